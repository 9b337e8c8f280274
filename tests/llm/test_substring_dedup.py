from collections import Counter
from itertools import groupby

from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    tokenize,
)
from tillstream.llm.substring_dedup import remove_repeated_passages


def brute_force_dedup(rows, window):
    doc_words = [tokenize(text) for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_indices = {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield doc_id, retained_words, len(words), len(removed_indices), [
            (run[0], run[-1] + 1) for run in runs
        ]


def test_matches_brute_force_across_blocks_and_on_edge_cases(spark):
    passage = generate_prose("passage", 60)
    at_threshold = generate_prose("exact", 35)
    too_short = generate_prose("short", 34)
    texts = [
        f"{generate_prose(i, i)} {passage}\n{generate_prose(-i, 30 - i)}"
        for i in range(31)
    ]
    texts += [
        f"a {at_threshold} b",
        at_threshold.replace(" ", "\t\n"),
        f"c {too_short} d",
        f"e {too_short} f",
        passage.upper(),
        "la " * 36,
    ]
    texts += [
        f"{generate_prose('self', 40)} x {generate_prose('self', 40)}",
        f"{generate_prose('deep', 20_000)} {passage}",
        "lo " * 35,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = remove_repeated_passages(
        documents(spark, rows), block_bytes=10_000
    ).collect()
    actual = (
        (
            r.doc_id,
            tokenize(r.text),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.removed)),
        )
        for r in result
    )
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, 35))


def test_preserves_whitespace_and_windows_do_not_span_documents(spark):
    rows = [
        (1, " one\ttwo\na b c\n three "),
        (2, "four  a b c"),
        (3, "x y"),
        (4, "z"),
        (5, "x y z"),
    ]
    result = remove_repeated_passages(documents(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert sort_rows(result.collect()) == [
        (1, " one\ttwo\nthree "),
        (2, "four  "),
        *rows[2:],
    ]


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_passages(
        documents(spark, [(1, generate_prose(1, 50)), (2, generate_prose(1, 50))])
    )
    result.collect()
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()


def test_empty_and_duplicate_free_tables_are_unchanged(spark):
    assert remove_repeated_passages(
        documents(spark, [(1, generate_prose(1, 50))])
    ).first().text == generate_prose(1, 50)
    assert remove_repeated_passages(documents(spark, [])).collect() == []
