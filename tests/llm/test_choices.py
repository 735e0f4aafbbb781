import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_fixtures import documents, no_documents, texts

from tremorlake.llm.chat import repair_conversations
from tremorlake.llm.mixing import capped_targets, mix_sources, route
from tremorlake.llm.neighbours import nearest_neighbours
from tremorlake.llm.toxicity import drop_toxic, fit, score_toxicity


def test_held_out_toxicity(spark):
    # Made-up sentences; "grumbletoad" stands for an insult.
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "or", "eth", "ing", "ous")]
    draw = np.random.default_rng(1)
    rows = []
    for k in range(600):
        text = draw.choice(words, 40).tolist()
        if k % 6 == 0:
            text[draw.integers(40)] = "Grumbletoad"
        rows.append((k, " ".join(text), int(k % 6 == 0)))
    data = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    labels = data.select("doc_id", "toxic")
    scores = {r.doc_id: r for r in score_toxicity(data.drop("toxic"), labels).collect()}
    held = [(scores[k].predicted, toxic) for k, _, toxic in rows if scores[k].held_out]
    assert len(held) > 60 and np.mean([a == b for a, b in held]) > 0.97
    assert scores[900].score == scores[901].score < 0.5
    kept = drop_toxic(data, labels)
    assert kept.columns == data.columns and kept.count() == sum(1 - r.predicted for r in scores.values())
    assert score_toxicity(data.drop("toxic"), labels.limit(0)).count() == 602


def test_words_of_clean_texts_lower_the_score():
    # Made-up sentences; "grumbletoad" stands for an insult and "lullaby" for a kind word.
    plain = [f"number {k * 7919 % 1000} of many" for k in range(300)]
    toxic = np.arange(300) % 3 == 0
    model = fit(pa.table({"text": [t + (" grumbletoad" if bad else " lullaby") for t, bad in zip(plain, toxic)]}), toxic)
    kind, neutral, rude = model.scores(pa.array(["many lullaby", "many", "many grumbletoad"]))
    assert kind < neutral < rude and kind < 0.5 < rude


def test_targets_stop_at_three_times_the_size():
    assert capped_targets(100, [90, 10], [1, 3]) == pytest.approx([70, 30])
    assert capped_targets(0, [0, 0], [1, 2]) == [0, 0]


def test_flow_prefers_first_uses_and_moves_shared_documents():
    # Source 1 can only be filled by the shared pattern, so source 0 takes its own twice.
    assert route([((0,), 10), ((0, 1), 10)], [15, 10]) == [[10, 5, 0], [10, 0, 0]]


def test_mix_reaches_its_targets(documents, texts, no_documents):
    rows = mix_sources(documents).collect()
    source = {r.doc_id: r.source for r in documents.collect()}
    taken, target = {}, {}
    for r in rows:
        assert r.taken <= 3 * r.size and r.size == len(texts[r.doc_id].encode().split())
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] / target[s] - 1) < 0.02 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert sorted(rows) == sorted(mix_sources(documents.repartition(7)).collect())
    assert mix_sources(no_documents).count() == 0


def test_neighbours_match_a_search_of_all_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((20, 16))[draw.integers(20, size=3000)] + 0.3 * draw.standard_normal((3000, 16))
    vectors[1000:1600] = vectors[0]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = np.array(vectors, np.float32).astype(float)
    found = nearest_neighbours(df).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 3000, 100))
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(3000), away)) if k != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].tolist() == pytest.approx(away[own["vec_id"]].tolist())
    assert hits >= 0.95 * 10 * found["query_id"].nunique()
    assert nearest_neighbours(df.where("vec_id < 4")).count() == 3 and nearest_neighbours(df.limit(0)).count() == 0


def rendered(df):
    pieces = {}
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn, r.place)):
        pieces[r.conv_id] = pieces.get(r.conv_id, "") + r.piece
    return pieces


def test_repaired_roles_alternate(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet")
    for text in rendered(repair_conversations(turns)).values():
        roles = " ".join(re.findall(r"<\|im_start\|>(\w+)\n", text))
        assert re.fullmatch(r"(system ?)?(user assistant ?)*(user)?", roles) and text.count("<|im_end|>") == len(roles.split())


def test_cheapest_repair_also_over_many_blocks(spark):
    # Conversations made up for the test.
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, None, "<|im_end|>"), (2, 0, "assistant", "x")]
    rows += [(3, k, "user" if k % 2 == 0 else "assistant", str(k)) for k in range(3000)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    texts = rendered(found)
    assert texts[1] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\n<| im_end|><|im_end|>\n"
    assert texts[2] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nx<|im_end|>\n"
    assert found.where("conv_id = 3 and action <> 'keep'").count() == 0 and texts[3].count("<|im_end|>") == 3000
