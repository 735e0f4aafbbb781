import hashlib
from collections import defaultdict

from corpus_fixtures import WORD, documents, made_up, no_documents, texts

from tremorlake.llm.line_duplicates import remove_repeated_lines
from tremorlake.llm.long_repeats import remove_repeats


def without_repeats(texts, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            part = tuple(words[i : i + window])
            if part in seen:
                gone[i : i + window] = [True] * window
            seen.add(part)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def without_repeated_lines(texts):
    """Compare each line with all variants of all earlier lines, by words and by characters."""
    whole, shorter, out = set(), defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        parts, left = text.split("\n") if text else [], []
        for part in parts:
            words = tuple(part.encode().split())
            forms = [words] * (len(words) >= 8) + [b" ".join(words).decode()] * (0 < len(words) <= 8)
            near = False
            for form in forms:
                variants = [form[:i] + form[i + 1 :] for i in range(len(form))] if len(form) >= 8 else []
                near |= form in whole or form in shorter or any(v in whole or (i, len(form)) in shorter.get(v, ()) for i, v in enumerate(variants))
                whole.add(form)
                for i, v in enumerate(variants):
                    shorter[v].add((i, len(form)))
            if not near:
                left.append(part)
        out[doc_id] = (len(parts), len(parts) - len(left), "\n".join(left))
    return out


def test_repeats_match_a_comparison_of_all_windows(documents, texts):
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(documents).collect()} == without_repeats(texts)


def test_repeats_in_periodic_and_odd_texts(made_up, no_documents):
    rows = ["a b " * 40, "x " * 50, "x " * 30 + "y " + "x " * 25, "b a " * 30 + "c", None, "", "q " + "x " * 22, "long " + "z" * 100_000]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(made_up(*rows), keep_text=True).collect()}
    assert got == without_repeats({k: t or "" for k, t in enumerate(rows)})
    assert remove_repeats(no_documents).count() == 0


def test_lines_match_a_comparison_of_all_variants(documents, texts):
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text or "") for r in remove_repeated_lines(documents).collect()}
    assert got == without_repeated_lines(texts)


def test_one_word_may_differ_but_not_two(made_up, no_documents):
    line = "one two three four five six seven eight nine"
    rows = [line, line.replace("five", "5"), line + " ten", "zero " + line.removesuffix(" nine"), "short line\nshort  line\n\n", None, ""]
    got = {r.doc_id: r.text for r in remove_repeated_lines(made_up(*rows)).collect()}
    assert got == {0: line, 1: "", 2: "", 3: rows[3], 4: "short line\n\n", 5: None, 6: ""}
    assert remove_repeated_lines(no_documents).count() == 0


def test_very_short_lines_must_be_equal(made_up):
    rows = ["St.\nEs.\n12", "It.\nSt.\n13", "Page 10\nPage 100", "Page 11\nPage 101", "z" * 50_000, "z" * 50_001]
    got = {r.doc_id: r.text for r in remove_repeated_lines(made_up(*rows)).collect()}
    assert got == {0: rows[0], 1: "It.\n13", 2: "Page 10", 3: "Page 11", 4: rows[4], 5: ""}


def test_short_lines_and_lines_without_blanks(made_up):
    rows = ["Yes.\nAll rights reserved.\n今日は天気がいいので散歩に行きます。", "All rights reserved!\nYes.\nNo.", "今日は天気がよいので散歩に行きます。\n今日は天気が悪いので家にいます。", "a\nb\na"]
    rows += ["one two three four five six seven", "one two three four five six sev en", "one two three four five six seven eight"]
    got = {r.doc_id: r.text for r in remove_repeated_lines(made_up(*rows)).collect()}
    assert got == {0: rows[0], 1: "No.", 2: "今日は天気が悪いので家にいます。", 3: "a\nb", 4: rows[4], 5: "", 6: rows[6]}
