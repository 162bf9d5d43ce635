"""End-to-end pipeline tests on synthetic data, plus checks shared by the corpus queries."""

import re

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ratebook.llm import quality_rules, queries
from ratebook.llm.__main__ import main
from ratebook.sources.scratch import materialize
from tests.helpers import get_physical_plan, write_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    replaced,
    generate_sentence,
    with_conflicting_columns,
)

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def write_tables(data_dir, **tables):
    for name, ddl in TABLE_SCHEMAS.items():
        write_rows(
            data_dir / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(ddl)
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The credential and the low-quality text are synthetic.
    item = generate_sentence(0, 30)
    base_words = generate_words(1, 200)
    rows = [
        (1, "$$$ ".join(base_words)),
        (2, replaced(base_words, [50]) + "."),
        (3, replaced(base_words, [150]) + "."),
        (4, f"{generate_sentence(2, 40)} {item} {generate_sentence(3, 40)}"),
        (5, f"password = madeupmadeupmadeup {generate_sentence(4, 40)}"),
        *[(6, generate_sentence(5, 20_000), None, None)] * 2,
        (None, generate_sentence(6, 40)),
        (7, None),
        (8, ""),
    ]
    data_dir = write_tables(tmp_path, benchmark=[(0, item)])
    docs_df = input_df = with_conflicting_columns(documents(spark, rows))

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())

    *intermediate_outputs, mixed_rows = stage_outputs
    assert [
        sorted(row.doc_id or 0 for row in output) for output in intermediate_outputs
    ] == [
        [0, 2, 3, 4, 5, 6, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 5, 6],
        [0, 2, 5, 6],
    ]
    assert {row.text for row in mixed_rows if row.doc_id == 5} == {
        f"[REDACTED] {generate_sentence(4, 40)}"
    }
    assert sum(row.tokens_used for row in mixed_rows) == 200 + 41 + 20_000 + 40


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.chat_examples,
        queries.document_tokens,
        queries.personal_data,
        queries.quality_scores,
        queries.rule_verdicts,
        queries.secrets,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_runs_operator(spark, tmp_path):
    # The email address is synthetic.
    data_dir = write_tables(
        tmp_path, documents=[(7, "to jo@example.org", "en", "site", 17)]
    )

    main(["personal-data", "--data", data_dir, "--output", f"{data_dir}/found"], spark)

    assert spark.read.parquet(f"{data_dir}/found").first().spans == "email:3:17"


def test_jvm_operators_avoid_python_udfs_and_extra_shuffles(spark, small_data):
    docs_df = queries.read_table(spark, small_data, "documents")
    shuffles_by_plan = {
        get_physical_plan(quality_rules.build_quality_metrics(docs_df)): 0,
        get_physical_plan(
            corpus_pipeline.apply_quality_rules(spark, docs_df, small_data)
        ): 0,
        get_physical_plan(
            corpus_pipeline.redact_secrets(spark, docs_df, small_data)
        ): 0,
        get_physical_plan(queries.secrets(spark, small_data)): 0,
        get_physical_plan(queries.chat_examples(spark, small_data)): 1,
    }

    for plan, expected_shuffles in shuffles_by_plan.items():
        operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
        assert (
            operators.count("Exchange") == expected_shuffles
            and operators.count("Scan") == 1
        )
        assert not re.search("Python|Arrow|Pandas", " ".join(operators))
