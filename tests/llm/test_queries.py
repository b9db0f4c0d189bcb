"""Tests for the reports and the corpus pipeline, using the sample corpus and an empty corpus."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from blockwait.llm import queries, statements
from blockwait.llm.corpus import read_documents, read_labels
from blockwait.llm.tokens import read_vocabulary
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    split_words,
)

REPORTS = [
    queries.repeated_passages,
    queries.exact_copies,
    queries.personal_data_spans,
    queries.source_mix,
    queries.near_copies,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.repeated_lines,
    queries.shard_manifest,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def write_test_corpus(spark, path, rows):
    make_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_corpus_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_test_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "report, sql",
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.near_copies, statements.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_reports_match_reference_sql(spark, sample, report, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(sql)
        result = report(spark, sample)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def test_repeated_passages_report_matches_brute_force(spark, sample):
    texts = [
        row.text
        for _, row in sorted(collect_by_id(read_documents(spark, sample)).items())
    ]
    assert collect_by_id(queries.repeated_passages(spark, sample)) == {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in test_suffix_dedup.brute_force(
            texts, 50
        ).items()
    }


def test_personal_data_report_includes_spans_and_digest(spark, tmp_path):
    # These addresses are synthetic.
    corpus_dir = write_test_corpus(
        spark, tmp_path, [(1, "192.0.2.1 a[at]example.org b@example.org")]
    )
    digest = hashlib.sha256(b"email:27:40,ip:0:9").hexdigest()
    expected = (1, 1, 1, 0, 0, digest, "email:10:26,email:27:40,ip:0:9", 1)
    assert queries.personal_data_spans(spark, corpus_dir).collect() == [expected]


def test_both_quality_filters_agree_with_labels(spark, sample):
    labels = read_labels(spark, sample)
    scores = queries.quality_scores(spark, sample).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    assert (
        np.mean([row.predicted == row.quality for row in scores if row.held_out])
        >= 0.98
    )
    rule_results = (
        queries.quality_verdicts(spark, sample).join(labels, "doc_id").collect()
    )
    assert (
        np.mean(
            [row.kept == row.quality for row in rule_results if not row.base_failed]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "report", [queries.source_mix, queries.shard_manifest], ids=["mix", "shards"]
)
def test_mixing_and_sharding_do_not_use_python_workers(
    spark, sample, report, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert len(report(spark, sample).collect()) == read_documents(spark, sample).count()


def test_each_pipeline_stage_produces_expected_output(spark, sample, tmp_path):
    chunks = corpus_pipeline.run(spark, sample, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == read_documents(spark, sample).columns for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        sorted(df.collect()) for df in stage_dfs
    )

    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean(
            [
                (row.doc_id in retained_ids) == row.quality
                for row in read_labels(spark, sample).collect()
            ]
        )
        >= 0.98
    )
    texts_before, texts_after = (
        ["".join(split_words(row.text)) for row in rows]
        for rows in (filtered, exact_deduped)
    )
    assert sorted(texts_after) == sorted(set(texts_before))
    components = test_near_dedup.brute_force([row.text for row in exact_deduped], 5, 80)
    assert (
        near_deduped
        == [row for index, row in enumerate(exact_deduped) if components[index][3]]
        != exact_deduped
    )
    assert set(mixed) <= set(near_deduped)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    expected = Counter()
    for row in mixed:
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            expected[row.doc_id, start, zlib.crc32(ids[start : start + 2048])] += 1
    assert (
        Counter((chunk.doc_id, chunk.start, chunk.ids_crc32) for chunk in chunks)
        == expected
    )


def test_pipeline_handles_edge_cases_and_resumes_after_last_stage(spark, tmp_path):
    corpus_dir = write_test_corpus(
        spark,
        tmp_path,
        [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "no id")],
    )
    first_run = sorted(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "work")).collect()
    )
    assert {chunk.doc_id for chunk in first_run} == {3, 5, 6, 7, 8}
    files = sorted((tmp_path / "work").rglob("*"))
    assert (
        sorted(corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "work")).collect())
        == first_run
    )
    assert sorted((tmp_path / "work").rglob("*")) == files
