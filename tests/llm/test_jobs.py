from kithscope.cli import main
from kithscope.llm.jobs import COMMANDS
from kithscope.llm.training_shards import read_sequences
from tests.llm.samples import documents


def test_cli_pipeline_runs_end_to_end(spark, tmp_path, library_encoding):
    def run_command(command: str, source: str, target: str, *options: str) -> int:
        return main(
            [command, f"{tmp_path}/{source}", f"{tmp_path}/{target}", *options],
            COMMANDS,
        )

    rows = [(1, "one made-up text", "en", "a"), (2, "two made-up texts", "en", "b=c")]
    documents(spark, rows).write.parquet(f"{tmp_path}/raw")
    assert run_command("dedup-passages", "raw", "cut", "--min-bytes", "10") == 0
    assert (
        run_command("mix", "cut", "mixed", "--weights", "b=c=1", "--scale", "0.5") == 0
    )
    assert run_command("write-shards", "mixed", "shards", "key", "--length", "6") == 0
    assert [
        library_encoding.decode(ids[ids < 50256])
        for ids in read_sequences(f"{tmp_path}/shards")
    ] == ["twostwos"]
    assert run_command("tokenize", "raw", "cut") == 1
