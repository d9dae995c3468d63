from fleetgauge.llm.cli import main
from tests.llm.support import write_corpus
from tests.support import collect_sorted


def test_plan_output_is_printed_or_written_to_parquet(spark, tmp_path, capsys):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "Under the MIT License.", None), (2, None, None)]
    )
    main(["licenses", data_dir])
    assert "mit|" in capsys.readouterr().out
    main(["licenses", data_dir, f"{tmp_path}/out"])
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/out"), "doc_id", "labels"
    ) == [(1, "mit"), (2, "")]
