"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text, table


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(100 + i, generate_text(i, 120, 20), "abc"[i % 3]) for i in range(30)]
    # Inject synthetic low-quality text, a duplicate with extra whitespace, and a near duplicate.
    low_quality_text = generate_text("junk", 90).replace(" ", "### ")
    injected_rows = [
        (200, low_quality_text),
        (201, clean_rows[0][1] + " "),
        (202, replace_random_words(clean_rows[1][1], 0, 1)),
    ]
    table(spark, clean_rows + injected_rows + EDGE_CASE_ROWS[:11]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    outputs = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    documents, filtered, exact_deduped, near_deduped, mixed, encoded = outputs

    assert all(
        output.schema == documents.schema
        for output in (filtered, exact_deduped, near_deduped, mixed)
    )
    assert ids(filtered) == Counter([*range(100, 130), 201, 202])
    assert ids(exact_deduped) == Counter([*range(101, 130), 201, 202])
    assert ids(near_deduped) == Counter([*range(101, 130), 201])
    assert set(ids(mixed)) < set(ids(near_deduped)) and set(ids(mixed).values()) == {
        1,
        2,
    }
    assert abs(ids(mixed).total() - 45) <= 2
    assert ids(encoded) == ids(mixed) == ids(corpus_pipeline.run(spark, str(tmp_path)))
    assert encoded.filter("n_tokens < 120 OR n_tokens <> size(token_ids)").isEmpty()
