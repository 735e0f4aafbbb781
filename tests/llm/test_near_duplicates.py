from collections import Counter, defaultdict

import numpy as np

from corpus_fixtures import WORD, documents, made_up, no_documents, texts

from tremorlake.llm import groups
from tremorlake.llm import near_duplicates as search
from tremorlake.llm.fingerprints import similar_texts
from tremorlake.llm.groups import components
from tremorlake.llm.near_duplicates import LANES, TOKENS, chosen_paths, least_lanes, near_duplicates


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def linked_components(texts, percent):
    """Every pair that shares a shingle is compared, and links are joined one by one."""
    sets, holders, shared = {d: shingle_set(t) for d, t in texts.items()}, defaultdict(list), Counter()
    for d, found in sets.items():
        for s in found:
            for other in holders[s]:
                shared[other, d] += 1
            holders[s].append(d)
    root = {d: d for d in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    return {d: (len(sets[d]), top(d)) for d in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_finds_every_link(documents, texts):
    assert found(near_duplicates(documents)) == linked_components(texts, 85)


def test_groups_larger_than_a_node(documents, texts):
    assert found(near_duplicates(documents, node_size=3)) == linked_components(texts, 85)


def test_work_on_a_chain_grows_with_its_length(spark, monkeypatch):
    # Made-up texts, each like the next but not like the one after that.
    compared, totals = [], []
    run = groups.map_groups
    monkeypatch.setattr(groups, "map_groups", lambda df, *rest: compared.append(df.count()) or run(df, *rest))
    for n in (150, 300):
        compared.clear()
        rows = [(k, " ".join(f"w{j}" for j in range(10 * k, 10 * k + 160))) for k in range(n)]
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), node_size=20).collect()
        assert {r.component_id for r in found} == {0}
        totals.append(sum(compared))
    assert totals[1] < 2.5 * totals[0]


def test_pairs_at_the_threshold_meet_in_large_nodes(spark):
    # Made-up tokens: documents 2k and 2k + 1 agree in each token with a chance of 0.8.
    draw = np.random.default_rng(3)
    one, other = draw.integers(0, 1 << 62, (2, 10_000, TOKENS))
    both = np.stack([one, np.where(draw.random(one.shape) < 0.8, one, other)], axis=1).reshape(-1, TOKENS)
    sets = spark.createDataFrame(list(enumerate(both.tolist())), "doc_id long, tokens array<long>").selectExpr("*", "0L as bits")
    met = chosen_paths(sets, node_size=1, alike=-1).selectExpr("grp", "id div 2 as pair").groupBy("grp", "pair").count().where("count > 1")
    assert met.select("pair").distinct().count() == 10_000


def test_sketches_of_pairs_at_the_threshold_agree():
    agree = np.random.default_rng(4).binomial(LANES, 0.8, 1_000_000)
    assert (agree < least_lanes(80)).sum() < 20


def test_odd_texts(made_up, no_documents):
    words = " ".join(f"w{k}" for k in range(60))
    rows = near_duplicates(made_up(None, "", " \n", "one two", "One  TWO", words, words + " end", "é" * 50_000)).collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in sorted(rows)] == [
        (0, 0, True), (0, 1, True), (0, 2, True), (1, 3, True), (1, 3, False), (56, 5, True), (57, 5, False), (1, 7, True),
    ]
    assert near_duplicates(no_documents).count() == 0


def test_fingerprint_bands_find_the_same_classes(documents, texts):
    classes = {r.doc_id: r.class_id for r in similar_texts(documents, 80).collect()}
    assert classes == {d: c for d, (_, c) in linked_components(texts, 80).items()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95)], "id long, root long")
    assert {(r.id, r.root) for r in components(links).collect()} == {(k, 1) for k in range(2, 41)} | {(95, 90), (100, 90)}


def test_distinct_sets_are_found_once(documents, monkeypatch):
    given, run = [], search.chosen_paths
    monkeypatch.setattr(search, "chosen_paths", lambda sets, *rest: given.append(sets) or run(sets, *rest))
    near_duplicates(documents)
    assert "Join" not in given[0]._jdf.queryExecution().executedPlan().toString()
