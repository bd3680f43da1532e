"""Tests for the corpus jobs and pipeline, using the sample tables and a small synthetic corpus."""

import zlib
from collections import Counter
from random import Random

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from firnline import cli
from firnline.llm import jobs
from firnline.llm.frames import read_corpus_table
from firnline.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from firnline.llm.pieces import PieceTokenizer
from firnline.sources.folders import materialize
from firnline.sources.tables import read_output
from tests.llm.texts import replace_random_words, generate_text
from tests.support.compare import assert_tables_equal
from tests.support.tables import build_arrow_table


def write_corpus(corpus_dir, documents, labels):
    schema = "doc_id bigint, text string, lang string, source string"
    pq.write_table(
        build_arrow_table(schema, documents), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        build_arrow_table("doc_id bigint, quality int", labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_near_duplicates_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(NEAR_DUPLICATE_GROUPS_SQL))
    assert_tables_equal(
        jobs.find_near_duplicates(spark, sample_tables).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("job", "table", "predicted", "actual"),
    [
        (jobs.score_quality, "labels", "predicted", "quality"),
        (jobs.identify_languages, "documents", "lang_pred", "lang"),
    ],
)
def test_classifiers_are_accurate_on_held_out_fold(
    spark, sample_tables, job, table, predicted, actual
):
    results = (
        job(spark, sample_tables)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_tables}/{table}.parquet"))
    )
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in results.doc_id
    ]
    assert (results[predicted] == results[actual])[results.held_out].mean() >= 0.98


def test_job_runs_from_cli(spark, sample_tables, tmp_path):
    cli.main(
        [
            "mix_documents",
            sample_tables,
            "--weights",
            "1",
            "--budget-share",
            "2",
            "--save",
            str(tmp_path),
        ],
        [jobs],
    )
    assert read_output(spark, str(tmp_path)).select("copies").distinct().collect() == [
        (2,)
    ]


@pytest.mark.parametrize("options", [{}, {"by_character": True, "kmer_length": 8}])
def test_signature_similarity_decreases_with_more_edits(spark, tmp_path, options):
    rng = Random(2)
    text = generate_text(rng, 400)
    texts = [
        text,
        text,
        replace_random_words(rng, text, 5),
        replace_random_words(rng, text, 60),
        generate_text(rng, 400),
        None,
        "",
    ]
    corpus_dir = write_corpus(
        tmp_path, [(n, text, None, None) for n, text in enumerate(texts)], []
    )
    signatures = dict(
        jobs.fingerprint_documents(spark, corpus_dir, n_orders=128, **options).collect()
    )
    match_counts = [
        sum(left == right for left, right in zip(signatures[0], signatures[n]))
        for n in range(1, 5)
    ]
    assert 128 == match_counts[0] > match_counts[1] > match_counts[2] > match_counts[3]
    assert signatures[5] == signatures[6]


def test_renders_conversations_with_named_template(spark, tmp_path):
    # Synthetic conversation for this test.
    turns = [(1, 1, "assistant", "Snow."), (1, 0, "user", "Weather?")]
    table = build_arrow_table(
        "conv_id bigint, turn int, role string, text string", turns
    )
    pq.write_table(table, tmp_path / "conversations.parquet")
    cli.main(
        [
            "format_conversations",
            str(tmp_path),
            "--template",
            "chatml",
            "--save",
            f"{tmp_path}/out",
        ],
        [jobs],
    )
    (row,) = read_output(spark, f"{tmp_path}/out").collect()
    assert (
        row.text
        == "<|im_start|>user\nWeather?<|im_end|>\n<|im_start|>assistant\nSnow.<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Snow.",
        "<|im_end|>",
    ]
    with pytest.raises(ValueError, match="choose from headings, chatml"):
        jobs.format_conversations(spark, str(tmp_path), template="plain")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    languages = [rng.choice(["north", "south"]) for _ in range(120)]
    clean = [
        (n, generate_text(rng, 90, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(languages)
    ]
    clean += [
        (None, generate_text(rng, 90), None, None),
        (150, generate_text(rng, 3000), "north", "source 0"),
    ]
    spam = [
        (n, generate_text(rng, 90).upper().replace(" ", "!! "), "north", "source 0")
        for n in range(200, 240)
    ]
    empty = [(300, None, "north", None), (301, "", None, "source 1")]
    duplicates = [
        clean[3],
        (400, clean[4][1], *clean[4][2:]),
        (401, replace_random_words(rng, clean[5][1], 1), *clean[5][2:]),
    ]
    labels = [(n, 1) for n in [*range(60), 300]] + [(n, 0) for n in range(200, 220)]
    corpus_dir = write_corpus(tmp_path, clean + spam + empty + duplicates, labels)

    documents_df = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        {"found": lit(1), "size": lit("x")}
    )
    columns, doc_counts = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        doc_counts[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )

    assert doc_counts["quality"] == Counter(
        row[0] for row in clean + empty + duplicates
    )
    assert doc_counts["language"] == Counter(row[0] for row in clean + duplicates)
    assert doc_counts["near_duplicates"] == Counter(row[0] for row in clean)
    texts = {doc_id: text for doc_id, text, *_ in clean}
    n_words = sum(
        len(texts[doc_id].split()) * count
        for doc_id, count in doc_counts["mix"].items()
    )
    assert (
        n_words == pytest.approx(1.5 * (121 * 90 + 3000), abs=1700)
        and max(doc_counts["mix"].values()) == 2
    )
    assert doc_counts["tokenize"] == doc_counts["mix"]
    reference_tokenizer = SentencePieceProcessor(
        model_proto=PieceTokenizer.load().model
    )
    assert all(
        row.ids == reference_tokenizer.encode(texts[row.doc_id])
        for row in documents_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
