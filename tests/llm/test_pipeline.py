"""End-to-end pipeline tests on sample documents mixed with synthetic test cases."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketgraph.llm import jobs
from tests.llm.support import create_corpus, with_conflicting_columns
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(start: int, count: int) -> str:
    """Generate distinct alphabetic words. Their language has no model, so they pass the first stage."""
    digits_to_letters = str.maketrans("0123456789", "aenotirsul")
    return " ".join(
        str(number).translate(digits_to_letters)
        for number in range(start, start + count)
    )


def test_each_stage_transforms_previous_stage_output(
    spark, small, tmp_path, monkeypatch
):
    passage = words(5000, 60)
    email = "jo@mail.example"
    synthetic_texts = {
        -1: None,
        -2: "",
        -3: words(1000, 300),
        -4: words(1000, 299),
        -5: f"{words(2000, 90)} {passage}",
        -6: f"{passage} {words(3000, 90)} {email}",
        -7: words(10_000, 50_000),
        None: words(4000, 20),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()
    ]
    rows += [rows[4], (-8, "$$$ ### %%% " * 40, "en", "src0", 480)]
    docs = with_conflicting_columns(
        jobs.read(spark, small, "documents").union(table(spark, rows, SCHEMA))
    )
    result_columns = "n_words", "spans", "repeats", "others"
    docs = docs.withColumns(dict.fromkeys(result_columns, F.lit("extra")))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    jobs.read(spark, small, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    stage_inputs = []

    def spy_on(stage):
        def run(session, input_df, input_dir):
            input_rows = input_df.collect()
            assert input_df.dtypes == docs.dtypes and {
                row[5:] for row in input_rows
            } == {input_rows[0][5:]}
            stage_inputs.append(
                ({row.doc_id: row for row in input_rows}, len(input_rows))
            )
            return stage(session, input_df, input_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    (raw, _), (filtered, _), (deduplicated, row_count), (trimmed, _), (masked, _) = (
        stage_inputs
    )
    assert not {-1, -2, -8} & set(filtered) and len(filtered) > 0.8 * len(raw)
    assert (
        -4 in deduplicated and -3 not in deduplicated and row_count == len(deduplicated)
    )
    assert trimmed[-5].text.strip() == words(2000, 90)
    assert masked[-6].text == f"{words(3000, 90)} [EMAIL]"
    assert all(
        masked[doc_id].text == synthetic_texts[doc_id] for doc_id in (-4, -7, None)
    )
    assert all(row.n_chars == len(row.text) for row in masked.values())

    reference_tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path("word_bpe_49k.json")
    )
    for doc_id, row in masked.items():
        ids = [*reference_tokenizer.encode(row.text, add_special_tokens=False).ids, 2]
        packed = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        assert packed == b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    started_stages = []
    create_corpus(spark, [(1, "x")]).write.parquet(f"{input_dir}/documents.parquet")

    def make_append_stage(letter):
        def stage(session, docs, data_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("broken off")
                if started_stages == ["a", "b"]
                else F.lit(letter)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    with pytest.raises(Exception, match="broken off"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
    for _ in range(2):
        assert_rows_equal(
            corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir).select(
                "text"
            ),
            [("xabc",)],
        )
    assert started_stages == ["a", "b", "b", "c"]
    create_corpus(spark, [(2, "y")]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    with pytest.raises(ValueError, match="was not made from"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)


def test_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(spark, [], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
