"""Tests for the corpus queries and pipeline, run against the test tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from aulario.llm import queries
from aulario.llm.chat import format_conversations
from aulario.sources.landed import read_table
from aulario.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_extra_columns,
    split_words,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.support import (
    assert_matches_sql,
    configured,
    collect_dicts,
    create_df,
    collect_tuples,
)
from tests.test_plans import get_explain_output

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_passages"])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, data_dir), data_dir, name)


def test_both_quality_models_agree_with_held_out_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels").where(queries.held_out())
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    classified_df = (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert (
        scored_df.selectExpr("avg(int(held_out AND predicted = quality))").first()[0]
        >= 0.95
    )
    assert classified_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.95


def test_chat_formatting_and_pseudonymization_use_no_python_udfs(spark, small_data_dir):
    chat_plan = get_explain_output(
        format_conversations(read_table(spark, small_data_dir, "conversations"))
    )
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonym_plan = get_explain_output(
            queries.pseudonymized_documents(spark, small_data_dir)
        )
    assert (
        not re.search("Python|Pandas|Arrow|ExistingRDD", chat_plan + pseudonym_plan)
        and "Exchange" not in pseudonym_plan
    )


@pytest.mark.parametrize(
    "name", ["quality_scores", "quality_verdicts", "page_texts", "piece_tokens"]
)
def test_row_wise_queries_have_one_python_eval_and_no_shuffle(
    spark, small_data_dir, name
):
    plan = get_explain_output(getattr(queries, name)(spark, small_data_dir), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("stage", [corpus_pipeline.deduplicate, corpus_pipeline.mix])
def test_applying_row_selection_shuffles_texts_once(spark, small_data_dir, stage):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_explain_output(
            stage(spark, read_table(spark, small_data_dir, "documents"), small_data_dir)
        )
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[_carried_0", plan)) == 1


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
def test_each_stage_transforms_full_output_of_previous_stage(spark, small_data_dir):
    stage_dfs = [read_table(spark, small_data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, pseudonymized, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs[:-1]
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert (
        set(dict(deduplicated))
        == {
            doc_id
            for doc_id, *_, is_canonical in brute_force_duplicate_groups(filtered, 5)
            if is_canonical
        }
        != set(dict(filtered))
    )
    assert dict(pseudonymized).keys() == dict(deduplicated).keys() and set(
        pseudonymized
    ) != set(deduplicated)
    assert stage_dfs[3].where("n_chars != length(text)").isEmpty()
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (pseudonymized, mixed)
    )
    assert set(mixed) <= set(pseudonymized) and words_after == pytest.approx(
        1.5 * words_before, rel=0.01
    )
    encoded = collect_dicts(stage_dfs[-1])
    assert Counter(row["doc_id"] for row in encoded) == Counter(
        doc_id for doc_id, _ in mixed
    )
    assert all(row["round_trips"] for row in encoded)


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
def test_pseudonymization_updates_character_counts(spark, small_data_dir):
    rows = [(year, f"May 1, {year}", "en", "web", 11) for year in range(2000, 2010)]
    pseudonymized = collect_dicts(
        corpus_pipeline.replace_personal_data(
            spark, create_df(spark, DOCUMENTS_SCHEMA, rows), small_data_dir
        )
    )
    assert (
        [row["n_chars"] for row in pseudonymized]
        == [len(row["text"]) for row in pseudonymized]
        != [11] * len(rows)
    )


@pytest.mark.filterwarnings("ignore:.*anyone can undo")
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, small_data_dir, name, stage
):
    rows = [
        (i or None, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(300, 0)])
    ]
    extra_columns = ("score", "key", "size", "copies", "encoded")
    result_df = stage(
        spark,
        with_extra_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows * 2), *extra_columns
        ),
        small_data_dir,
    )
    assert {
        tuple(row[column] for column in extra_columns)
        for row in collect_dicts(result_df)
    } == {extra_columns}
    assert (
        stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), small_data_dir).collect()
        == []
    )
