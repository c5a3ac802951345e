"""Tests for k-means: algorithm behaviour, output files, resuming runs and centre initialization."""

import math

import numpy as np
import pytest

from kithscope import schemas
from kithscope.cli import main
from kithscope.jobs import clustering
from kithscope.operators.clustering import points as point_passes
from kithscope.operators.clustering import results
from kithscope.operators.clustering.centres import Centres
from kithscope.operators.clustering.kmeans import Run, StopRule, fit, fit_centres
from kithscope.operators.clustering.points import PointBlocks, filter_finite_points
from kithscope.operators.clustering.seeding import fit_clusters
from kithscope.plans.shapes import create_local_df
from kithscope.queries import dataset
from tests.support import assert_rows_equal, read_output_lines, write_lines


def make_collinear_points(spark, *values: float):
    return create_local_df(
        spark, [(float(value), 0.0, 0.0, 0.0) for value in values], schemas.POINTS
    )


def make_centres(**values: float) -> Centres:
    return Centres.from_rows((cid, value, 0, 0, 0) for cid, value in values.items())


def squared_distances(points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - positions).sum(axis=2)


@pytest.fixture
def sample(spark, small_dir):
    return dataset.read(spark, small_dir, "data_points")[0], dataset.start(
        spark, small_dir, "k24"
    )


def test_ties_break_by_input_order_in_first_iteration_and_id_byte_order_afterwards(
    spark,
):
    initial_centres = make_centres(c2=0, c10=2)
    assert fit_centres(
        make_collinear_points(spark, 1), initial_centres, StopRule(max_rounds=1)
    ).ids == ("c2",)
    # After one iteration the centres are still at 0 and 2, and the equidistant point moves to the other cluster.
    fitted_centres = fit_centres(
        make_collinear_points(spark, -1, 1, 2),
        initial_centres,
        StopRule(max_rounds=2, threshold=-1),
    )
    assert [row[:2] for row in fitted_centres.rows()] == [("c10", 1.5), ("c2", -1.0)]


def test_sse_never_increases(sample):
    points, initial_centres = sample
    with PointBlocks(points) as blocks:
        [run] = fit(blocks, [Run.starting_at(initial_centres)])
        sse_history = [
            totals.squared_errors.sum()
            for totals in blocks.totals([step.centres for step in run.history])
        ]
    assert len(sse_history) > 3 and sse_history == sorted(sse_history, reverse=True)


def test_repartitioning_and_shuffled_partial_aggregates_give_same_centres(
    sample, monkeypatch
):
    points, initial_centres = sample
    expected = fit_centres(points, initial_centres, StopRule(max_rounds=4)).rows()
    monkeypatch.setattr(point_passes, "_MOST_GATHERED_SUBTOTALS", 0)
    monkeypatch.setattr(point_passes, "right_sized", lambda blocks, growth: blocks)
    assert (
        fit_centres(
            points.repartition(7), initial_centres, StopRule(max_rounds=4)
        ).rows()
        == expected
    )


def test_standardized_clusters_are_scale_invariant(sample):
    points, initial_centres = sample
    scaled_centres = Centres(
        initial_centres.ids, initial_centres.positions * [1024, 1, 1, 1]
    )
    scaled_result = results.standardized_centres(
        points.withColumn("w", points.w * 1024), scaled_centres
    )
    assert_rows_equal(
        scaled_result.drop("w"),
        results.standardized_centres(points, initial_centres).drop("w").collect(),
    )


def test_job_writes_iterations_convergence_report_and_assignments(spark, tmp_path):
    # Synthetic points; the last five lines are intentionally invalid.
    points_path = write_lines(
        tmp_path / "p.csv",
        "0,0,0,0",
        "2,0,0,0,9",
        "2.4E7,0,0,0",
        "w,x,y,z",
        "",
        "1,2,3",
        "NaN,0,0,0",
        "1e999,0,0,0",
    )
    centres_path = write_lines(
        tmp_path / "s.csv",
        "b,0,0,0,0",
        "",
        "a\t2.4e7,0,0,0",
        "far,-9e9,0,0,0",
        "short,1",
    )
    run_dir = tmp_path / "run"
    assert (
        main(
            [
                "kmeans",
                points_path,
                centres_path,
                str(run_dir),
                "20",
                "0.001",
                "AssignMents",
            ]
        )
        == 0
    )
    assert read_output_lines(run_dir / "centers/iter_0") == [
        "b\t0.0,0.0,0.0,0.0",
        "a\t2.4E7,0.0,0.0,0.0",
        "far\t-9.0E9,0.0,0.0,0.0",
    ]
    assert read_output_lines(run_dir / "centers/iter_2") == [
        "a\t2.4E7,0.0,0.0,0.0",
        "b\t1.0,0.0,0.0,0.0",
    ]
    assert (run_dir / "meta/convergence.txt").read_text().split() == [
        "converged=true",
        "roundsRun=2",
        "maxRoundsR=20",
        "threshold=0.001",
        "maxShiftLast=0.0",
        "unchangedStreak=1",
    ]
    assert sorted(read_output_lines(run_dir / "assignments/final")) == [
        "0.0,0.0,0.0,0.0,b,1.0,0.0,0.0,0.0\t1",
        "2.0,0.0,0.0,0.0,b,1.0,0.0,0.0,0.0\t1",
        "2.4E7,0.0,0.0,0.0,a,2.4E7,0.0,0.0,0.0\t1",
    ]

    (run_dir / "notes.txt").write_text("not written by the job")
    assert (
        main(
            ["kmeans", points_path, centres_path, str(run_dir), "0", "0.001", "centers"]
        )
        == 0
    )
    assert [
        iteration_dir.name for iteration_dir in (run_dir / "centers").iterdir()
    ] == ["iter_0"]
    assert not (run_dir / "assignments").exists() and (run_dir / "notes.txt").exists()
    assert {"converged=false", "maxShiftLast=Infinity"} <= set(
        (run_dir / "meta/convergence.txt").read_text().split()
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [("no centres", "at least one"), ("cid,w,x,y,z", "not a number")],
)
def test_invalid_initial_centres_fail_before_writing_output(
    spark, tmp_path, line, message
):
    input_paths = write_lines(tmp_path / "p.csv", "1,2,3,4"), write_lines(
        tmp_path / "s.csv", line
    )
    with pytest.raises(ValueError, match=message):
        clustering.kmeans(spark, *input_paths, str(tmp_path / "run"), 5, 0.1, "centers")
    assert not (tmp_path / "run").exists()


def test_step_output_can_initialize_next_step(spark, small_dir, sample, tmp_path):
    points_path, centres_path = dataset.paths(small_dir, "data_points", "start_centres")
    clustering.kmeans_step(
        spark, points_path, centres_path, str(tmp_path / "one"), start_name="k24"
    )
    second_step = clustering.kmeans_step(
        spark, points_path, str(tmp_path / "one"), str(tmp_path / "two")
    )
    assert (
        second_step.select("cid", *schemas.AXES).collect()
        == fit_centres(*sample, StopRule(max_rounds=2)).rows()
    )


def test_resume_skips_completed_iterations_and_ignores_partial_output(
    sample, tmp_path, monkeypatch
):
    stop_rule = StopRule(threshold=-1)
    run_dir = tmp_path / "run"
    baseline = clustering.fit_and_save(*sample, str(tmp_path / "unbroken"), stop_rule)
    clustering.fit_and_save(
        *sample, str(run_dir), stop_rule, pause_after=baseline.last.number - 1
    )
    assert not (run_dir / "meta").exists()
    # Simulate an interrupted write with a truncated line.
    write_lines(
        run_dir / f"centers/iter_{baseline.last.number}/part-00000",
        "c0\t1.0,2.0",
        end="",
    )
    calls, original_totals = [], PointBlocks.totals
    monkeypatch.setattr(
        PointBlocks, "totals", lambda *args: calls.append(1) or original_totals(*args)
    )

    resumed = clustering.fit_and_save(*sample, str(run_dir), stop_rule, resume=True)

    assert len(calls) == 1
    assert resumed.last.centres.rows() == baseline.last.centres.rows()
    assert (run_dir / "meta/convergence.txt").read_text() == (
        tmp_path / "unbroken/meta/convergence.txt"
    ).read_text()
    with pytest.raises(ValueError, match="other centres"):
        clustering.fit_and_save(sample[0], make_centres(a=1), str(run_dir), resume=True)


def test_learned_centres_are_accurate_converged_and_reproducible(
    spark, medium_dir, tmp_path
):
    [points_path], output_path = dataset.paths(medium_dir, "data_points"), str(
        tmp_path / "start"
    )
    learned = clustering.kmeans_auto_start(spark, points_path, output_path).toPandas()
    points_df = filter_finite_points(clustering.read_points(spark, points_path))
    points = np.array(points_df.collect())
    positions = learned[list(schemas.AXES)].to_numpy()
    sq_distances = squared_distances(points, positions)
    labels = sq_distances.argmin(axis=1)
    assert learned.n_points.tolist() == np.bincount(labels).tolist()
    assert len(learned) == 10 and learned.n_points.min() > 0
    assert np.allclose(learned.sse, np.bincount(labels, sq_distances.min(axis=1)))
    assert learned.sse.sum() <= 0.07 * points.var(axis=0).sum() * len(points)
    assert (
        sum(
            points[labels == n].var(axis=0).sum() * (labels == n).sum()
            for n in range(10)
        )
        >= 0.99 * learned.sse.sum()
    )
    assert np.array_equal(
        clustering.read_initial_centres(spark, output_path).positions, positions
    )
    assert np.array_equal(
        fit_clusters(points_df.repartition(5), 10).centres.positions, positions
    )


def test_each_distinct_point_gets_a_centre_when_fewer_than_k(spark):
    centres, totals = fit_clusters(
        make_collinear_points(spark, *[0.1] * 500, 2, 3, math.nan), 10
    )
    assert sorted(zip(centres.positions[:, 0], totals.sizes)) == [
        (0.1, 500),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize("far", [1e9, 1e200])
def test_no_empty_clusters_with_duplicates_and_outliers(spark, far):
    centres, totals = fit_clusters(
        make_collinear_points(spark, *[0.1] * 500, *range(10), far), 10
    )
    assert (
        len(set(centres.positions[:, 0])) == 10
        and totals.sizes.min() >= 1
        and totals.sizes.sum() == 511
    )
