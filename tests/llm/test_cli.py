import pytest

from tests.support import collect_sorted_rows
from tidemark.llm import cli


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in cli.JOBS)


def test_job_reads_inputs_and_writes_output(spark, tmp_path):
    # Synthetic conversation turns.
    turns = [(7, 1, "assistant", "Hello"), (7, 0, "user", "Hi")]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    output_path = f"{tmp_path}/chats"
    assert (
        cli.main(
            [
                "formatted-conversations",
                "--inputs",
                str(tmp_path),
                "--output",
                output_path,
            ]
        )
        == 0
    )

    text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    start = text.index("Hello")
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (7, 0, text, [(start, start + 5)])
    ]
