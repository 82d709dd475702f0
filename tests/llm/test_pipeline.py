"""End-to-end tests for the corpus pipeline on documents with injected data quality issues."""

from unittest import mock

import corpus_pipeline
from neighborframe.operators.small import create_local_df
from tests.llm.corpus import TextGenerator, documents, sort_rows, collect_sorted_tuples


def write_tables(spark, folder, rows, labels, items):
    tables = {
        "documents": documents(spark, rows, ", lang string"),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return tables["documents"].columns


def test_each_stage_drops_expected_rows_and_rerun_skips_completed_stages(
    spark, tmp_path, output
):
    generator = TextGenerator(1)
    german_syllables = "ach ein ung sch ber gen".split()
    item = generator.prose(30)
    clean = [(n, generator.prose(90), "en") for n in range(100)]
    clean += [(n, generator.prose(90, german_syllables), "de") for n in range(100, 200)]
    clean += [(200, None, None), (201, "", "en"), (None, generator.prose(9), "en")]
    clean.append((202, generator.prose(5_000), "en"))
    toxic = [(n, generator.insulting(90), "en") for n in range(300, 360)]
    duplicates = [
        (400, clean[0][1], "en"),
        (401, generator.edited(clean[1][1], 1), "en"),
        clean[2],
    ]
    contaminated = [(500, f"{generator.prose(50)} {generator.edited(item, 3)}", "en")]
    labels = [(n, 1, 0) for n in range(0, 200, 2)] + [
        (n, None, 1) for n in range(300, 345)
    ]
    columns = write_tables(
        spark, tmp_path, clean + toxic + duplicates + contaminated, labels, [(1, item)]
    )

    manifest = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path), output.path)
    )
    stage_dfs = [(output / name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.columns == columns for df in stage_dfs)
    *filtered, resampled = (
        collect_sorted_tuples(df, "doc_id", "text", "lang") for df in stage_dfs
    )
    assert filtered == [
        sort_rows(clean + duplicates + contaminated),
        sort_rows(clean + contaminated),
        sort_rows(clean),
    ]
    # The domain weights target 13,000 of the 14,000 English words and 4,250 of the 9,000 German words.
    assert set(resampled) < set(clean)
    assert 85 < sum(lang == "en" for *_, lang in resampled) < 102
    assert 30 < sum(lang == "de" for *_, lang in resampled) < 65
    assert sort_rows(row[0] for row in manifest) == sort_rows(
        row[0] for row in resampled
    )

    failing_stages = [
        (name, mock.Mock(side_effect=OSError)) for name, _ in corpus_pipeline.STAGES
    ]
    with mock.patch.object(corpus_pipeline, "STAGES", failing_stages):
        assert (
            collect_sorted_tuples(
                corpus_pipeline.run(spark, str(tmp_path), output.path)
            )
            == manifest
        )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
