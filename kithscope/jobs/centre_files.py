"""Directory layout and persistence for K-means centres and convergence reports."""

from pyspark.sql import SparkSession

from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.kmeans import Iteration, Run
from kithscope.sources import files
from kithscope.sources.sinks import as_text, write_summary

_PART_FILE = "part-00000"


def format_centres(centres: Centres) -> str:
    """Serialise centres as full-precision ``cid<TAB>w,x,y,z`` lines that can be read back as initial centres."""
    return "".join(
        f"{cid}\t{','.join(map(as_text, position))}\n"
        for cid, *position in centres.rows()
    )


def save_centres(spark: SparkSession, path: str, centres: Centres) -> None:
    files.archive_existing(spark, path)
    files.write_complete_folder(spark, path, _PART_FILE, format_centres(centres))


def load_saved_centres(spark: SparkSession, path: str) -> Centres:
    lines = files.read_small_file(spark, f"{path}/{_PART_FILE}").split("\n")[:-1]
    split_lines = (line.rpartition("\t") for line in lines)
    return Centres.from_rows(
        (cid, *map(float, position.split(","))) for cid, _, position in split_lines
    )


class RunFolder:
    """``centers/iter_N`` for each iteration, ``meta/convergence.txt`` and ``assignments/final``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.base = spark, base_dir
        self.assignments = f"{base_dir}/assignments/final"
        self.report = f"{base_dir}/meta/convergence.txt"

    def _iteration(self, iteration_no: int) -> str:
        return f"{self.base}/centers/iter_{iteration_no}"

    def clear(self) -> None:
        """Archive the previous run's output. Other files in the base directory are left untouched."""
        for subdir in ("meta", "assignments", "centers"):
            files.archive_existing(self.spark, f"{self.base}/{subdir}")

    def save_iteration(self, iteration: Iteration) -> None:
        save_centres(self.spark, self._iteration(iteration.number), iteration.centres)

    def saved_history(self) -> list[Iteration]:
        """Load saved iterations in order, stopping at the first missing or partially written one."""
        history: list[Iteration] = []
        while files.is_complete(self.spark, path := self._iteration(len(history))):
            centres = load_saved_centres(self.spark, path)
            history.append(
                history[-1].moved_to(centres) if history else Iteration(0, centres)
            )
        return history

    def save_report(self, run: Run) -> None:
        report = {
            "converged": run.converged,
            "roundsRun": run.last.number,
            "maxRoundsR": run.rule.max_rounds,
            "threshold": float(run.rule.threshold),
            "maxShiftLast": run.last.max_shift,
            "unchangedStreak": run.last.unchanged_streak,
        }
        write_summary(self.spark, self.report, report)
