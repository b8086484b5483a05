"""Test that each pipeline stage processes the output of the previous stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import replace_every_nth_word, generate_text, count_rows


def test_stages_produce_expected_output_when_resumed_after_failure(
    spark, tmp_path, monkeypatch
):
    # The insult and the email address are synthetic.
    clean_texts = [
        *(generate_text(n, 60) for n in range(60)),
        f"{generate_text(60, 300)} Write to ann@example.org today",
    ]
    toxic_texts = [f"{generate_text(100 + n, 60)} You zorp." for n in range(30)]
    benchmark_text = generate_text(200, 20)
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0],
        replace_every_nth_word(clean_texts[60], 150),
        f"{generate_text(201, 40)} {benchmark_text}",
    ]
    tables = {
        "documents": pa.table({"doc_id": range(len(texts)), "text": texts}),
        "labels": pa.table(
            {"doc_id": range(85), "toxic": [int(n > 60) for n in range(85)]}
        ),
        "benchmark": pa.table({"item_id": [0], "text": [benchmark_text]}),
    }
    data_dir = corpus.write(tmp_path, tables)
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in stages]
    options = {"output_dir": tmp_path / "out", "trial": True}
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, data_dir, **options)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    packed_df = corpus_pipeline.run(spark, data_dir, **options)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    stage_outputs = corpus_pipeline.run_stages(spark, data_dir, **options)

    def collect_output(stage):
        return dict(iter(count_rows(stage_outputs[stage])))

    assert collect_output("toxicity").keys() == {*range(61), 91, 92, 93}
    assert collect_output("near_duplicates").keys() == {*range(61), 93}
    assert collect_output("decontamination") == dict(enumerate(clean_texts))
    assert [
        key for key, text in collect_output("pii").items() if text != clean_texts[key]
    ] == [60]
    assert set(count_rows(packed_df, "doc_id")) == {(key,) for key in range(61)}


def test_persisting_output_requires_pseudonym_secret(spark, odd_corpus_dir, tmp_path):
    with pytest.raises(ValueError, match="pseudonymSecret"):
        corpus_pipeline.run(spark, odd_corpus_dir, output_dir=tmp_path)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, odd_corpus_dir):
    stage_outputs = corpus_pipeline.run_stages(spark, odd_corpus_dir)
    packed_df = stage_outputs.pop("packing")
    assert {tuple(df.columns) for df in stage_outputs.values()} == {
        ("doc_id", "text", *corpus.CONFLICTING_COLUMNS)
    }
    deduplicated_ids = sorted(
        count_rows(stage_outputs["near_duplicates"], "doc_id").elements()
    )
    assert [key for (key,) in deduplicated_ids] == [
        -3,
        1,
        3,
        4,
        5,
        7,
        9,
        10,
        11,
        12,
        2**62,
    ]
    assert set(count_rows(packed_df, "doc_id")) == set(deduplicated_ids) - {
        (5,),
        (11,),
        (12,),
    }


def test_empty_input_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
