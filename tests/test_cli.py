"""Tests that each CLI command runs its job and prints the output path."""

from pathlib import Path

import pytest

from tastegrid.cli import main

COMMANDS = [
    ("cluster {files}/points {out} -k 2", "report.txt"),
    ("recommend-user {files}/ratings {out} --user 1", "item.tsv"),
    (
        "recommend-all {tables}/rating_log.parquet {out} --method item --top 2",
        "lists.tsv",
    ),
    (
        "score-file {files}/ratings {files}/requests {out} --epochs 1 --triplets 10",
        "scores.csv",
    ),
    ("train {tables}/rating_log.parquet {out} --epochs 1 --factors 4", "user_factors"),
    (
        "recommend-all {tables}/rating_log.parquet {out} --method latent --factors 2",
        "coordinates",
    ),
    (
        "recommend-unseen {tables}/rating_log.parquet {out} --cutoff 2024-10-01 --epochs 1",
        "lists",
    ),
    ("analyze-matrix {tables}/matrix_rows.parquet {out}", "summary"),
    (
        "reduce-matrix {tables}/matrix_rows.parquet {out} -k 2 --id-column row_id",
        "reduced",
    ),
    ("group-diameters {tables}/embeddings.parquet {out}", "diameters"),
    ("refresh {tables}/rating_log.parquet {out} --batch 1", "lists.tsv"),
    ("eigenpairs {tables}/matrix_cells.parquet {out} -k 2", "report"),
]


@pytest.mark.parametrize(
    "command, output", COMMANDS, ids=[command.split()[0] for command, _ in COMMANDS]
)
def test_command_writes_output_and_prints_path(
    spark, awkward, tmp_path, capsys, command, output
):
    (tmp_path / "points").write_text("0 0\n1 1\n5 5\n")
    (tmp_path / "ratings").write_text("1,1,4,9\n1,1001,2,9\n2,1,3,9\n")
    (tmp_path / "requests").write_text("2,1001,9\n")
    main(
        command.format(
            files=tmp_path, tables=awkward.folder, out=tmp_path / "out"
        ).split()
    )
    assert (Path(capsys.readouterr().out.strip()) / output).exists()
