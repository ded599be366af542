"""Test substring deduplication against a brute-force reference implementation."""

import random

import pytest

from aulario.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_words,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts, create_df, collect_tuples

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_substring_dedup(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), " ".join(
            w for index, w in enumerate(words) if index not in removed
        )


@pytest.mark.parametrize(("width", "partitions"), [(1, 2), (5, 1), (5, 7)])
def test_matches_brute_force_on_null_and_duplicate_ids_and_edge_case_texts(
    spark, width, partitions
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abAé", k=rng.randint(0, 30))) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    rows = [(rng.choice([None, *range(-20, 80)]), text) for text in texts]
    rows += rows[:10]
    deduped_df = remove_repeated_passages(
        create_df(spark, TEXTS_SCHEMA, rows).repartition(partitions), width
    )
    assert_rows_equal(
        deduped_df.select(*RESULT_COLUMNS), brute_force_substring_dedup(rows, width)
    )


def test_adjacent_windows_merge_into_maximal_intervals(spark):
    rows = [(1, "a b c"), (2, "d e"), (3, "x a b c d e y d e")]
    deduped_df = remove_repeated_passages(
        create_df(spark, TEXTS_SCHEMA, rows), 2
    ).where("doc_id = 3")
    assert collect_tuples(deduped_df.select("removed", "kept_text")) == [
        ([{"start": 1, "stop": 6}, {"start": 7, "stop": 9}], "x y")
    ]


def test_removes_50_word_passage_at_end_of_long_text_but_keeps_49_word_passage(spark):
    passage = generate_words(50, "passage")
    long_prefix = generate_words(400_000, "long")
    rows = [
        (1, " ".join(passage)),
        (2, " ".join(long_prefix + passage)),
        (3, " ".join(["new", *passage[1:]])),
    ]
    deduped_df = remove_repeated_passages(create_df(spark, TEXTS_SCHEMA, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "n_words", "n_removed"),
        [(1, 50, 0), (2, 400_050, 50), (3, 50, 0)],
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    extra_columns = ("hashes", "outcome", "bucket", "a.b", "_carried_0")
    (row,) = collect_dicts(
        remove_repeated_passages(
            with_extra_columns(
                create_df(spark, TEXTS_SCHEMA, [(1, "a")]), *extra_columns, "N_WORDS"
            )
        )
    )
    assert (
        [row[name] for name in extra_columns] == list(extra_columns)
        and row["n_words"] == 1
        and "N_WORDS" not in row
    )
    assert remove_repeated_passages(create_df(spark, TEXTS_SCHEMA, [])).collect() == []
