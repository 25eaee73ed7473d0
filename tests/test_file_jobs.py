"""Trainer and scorer on real text files, and their commands."""

import pytest

from gradeflow import score, train
from gradeflow.plans import text_jobs as tx
from gradeflow.plans.file_jobs import score_files, train_on_files
from gradeflow.sources.landing import lines_for_path


def test_text_files_give_the_same_rows_as_the_landing_tables(spark, tiny_tables, scratch, capsys):
    argv = tx.first_successful_train(spark, tiny_tables)
    files = []
    for name, path in zip(("train", "validation"), argv, strict=False):
        files.append(f"{scratch}/{name}/delivery/lines.csv")
        lines_for_path(spark, tiny_tables, path).select("value").write.text(files[-1])
    report = {r["model"]: r for r in train_on_files(spark, f"{scratch}/train", files[1], f"{scratch}/store").collect()}
    expected = tx.naive_bayes_text_accuracy(spark, tiny_tables, argv[0], argv[1]).first()
    assert (report["naive_bayes"]["n"], report["naive_bayes"]["correct"]) == (expected["n"], expected["correct"])
    for model_type in ("0", "1", "2", "3"):
        row = score_files(spark, model_type, f"{scratch}/store", files[1]).first()
        assert row == report[row["model"]]
    assert score.main(["1", f"{scratch}/store", files[1]]) == 0
    assert "naive_bayes" in capsys.readouterr().out


def test_a_bad_line_in_a_text_file_fails_the_job(spark, scratch):
    # Made-up line: its last field is no number.
    spark.createDataFrame([("1;2;x",)], "value string").write.text(f"{scratch}/bad")
    with pytest.raises(tx.JobFailed, match="bad line"):
        train_on_files(spark, f"{scratch}/bad", f"{scratch}/bad", f"{scratch}/store", width=2)


def test_commands_print_their_usage(capsys):
    for command in (train, score):
        assert command.main(["one", "two"]) == 2
        assert capsys.readouterr().out.startswith("usage:")
