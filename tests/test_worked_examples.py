"""Check analyses against hand-computed results on small synthetic tables.

At distance ``UNIT``, grid cells have side length 1. Points 1 and 2 coincide at the origin, point 3 is
at (1, 0), point 4 is at (3, 0), and point 5 is far away. Within that distance (about 2.83), their
neighbor counts are 3, 3, 4, 2 and 1. Their 3x3 cell neighborhoods contain 3, 3, 3, 1 and 1 points,
and their 7x7 neighborhoods contain 4, 4, 4, 4 and 1.
"""

import math
from datetime import date, datetime

import pytest

from farfield.queries import clustering, files, frequent, grid, outliers
from tests.datasets import write_table
from tests.support import collect_sorted_rows

UNIT = math.sqrt(8)
MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)
COORDS_BY_ID = {
    1: (0.0, 0.0),
    2: (-0.0, 0.0),
    3: (1.0, 0.0),
    4: (3.0, 0.0),
    5: (30.0, 40.0),
}
POINTS = [
    (point_id, 7, *coords, None, MONDAY) for point_id, coords in COORDS_BY_ID.items()
]
# Stream 1 sends 7 8 7 8 7 9 on Monday; the stream with a null ID sends 9 9 9 7 on Tuesday.
ITEM_EVENTS = [
    (2 * i, 1, item, MONDAY, TUESDAY) for i, item in enumerate([7, 8, 7, 8, 7, 9])
]
ITEM_EVENTS += [
    (2 * i + 1, None, item, TUESDAY, TUESDAY)
    for i, item in enumerate([9, 9, None, 9, 7])
]
TABLES = {
    "plane_points": [
        *POINTS,
        POINTS[0],
        (6, 7, math.nan, 0.0, None, MONDAY),
        (7, None, None, 0.0, None, MONDAY),
    ],
    "point_changes": [
        (1, 4, TUESDAY, False, 2.0, 0.0),
        (2, 4, MONDAY, True, None, None),
        (3, 5, MONDAY, True, None, None),
    ],
    "probe_points": [
        (1, 0.0, 1.0, False),
        (2, 5.0, 0.0, True),
        (3, 99.0, 0.0, True),
        (5, 5.0, 0.0, False),
        (10, 99.0, 0.0, True),
    ],
    "point_lines": [
        (4, "a", "1,2"),
        (3, "a", "3,4"),
        (5, "a", "x,y"),
        (6, "b", None),
        (7, "b", "1"),
        (8, "b", "1,inf"),
    ],
    "events": [(1, x, f'{{"k": {y}}}') for x, y in COORDS_BY_ID.values()]
    + [(2, 1.0, '{"k": "0"}')],
    "item_arrivals": [*ITEM_EVENTS, ITEM_EVENTS[0]],
}
GRID = {"distance": UNIT, "max_neighbors": 2}
CLUSTERS = {"k": 2, "buckets": 2}
CASES = [
    (
        outliers.point_set_profile,
        {},
        [(7, 7, 5, 1, 4, 0, 30, 0, 40), (None, 1, 0, 1, 0, None, None, None, None)],
    ),
    (
        files.point_file_audit,
        {},
        [("a", "not_a_number", 1, 5), ("a", "ok", 2, 3)]
        + [
            ("b", "blank", 1, 6),
            ("b", "field_count", 1, 7),
            ("b", "out_of_range", 1, 8),
        ],
    ),
    (
        outliers.outlier_status_changes,
        {"distance": UNIT, "max_neighbors": 3},
        [
            (1, "outlier", "inlier"),
            (2, "outlier", "inlier"),
            (4, "outlier", "inlier"),
            (5, "outlier", "absent"),
        ],
    ),
    (
        outliers.outlier_parameter_sweep,
        {"distances": (UNIT, 200.0), "neighbor_limits": (1, 3)},
        [(UNIT, 1, 1, 1, 1), (UNIT, 3, 4, 1, 4), (200, 1, 0, 0, 0), (200, 3, 0, 0, 0)],
    ),
    (
        outliers.outlier_groups,
        {"distance": UNIT, "max_neighbors": 4},
        [(1, 4, 0, 3, 0, 0), (5, 1, 30, 30, 40, 40)],
    ),
    (
        outliers.local_outlier_factors,
        {"max_neighbors": 1},
        [
            (1, 1, 1),
            (2, 1, 1),
            (3, 1, 1),
            (4, 2, 2),
            (5, math.hypot(27, 40), math.hypot(27, 40) / 2),
        ],
    ),
    (
        outliers.local_outlier_factors,
        {"max_neighbors": 4},
        [(point_id, None, None) for point_id in COORDS_BY_ID],
    ),
    (grid.frequent_cells, {"phi": 0.4, "side": 2.0}, [(0, 0, 3, 0.6, 2)]),
    (grid.event_outlier_summary, GRID, [(5, 4, 1, 1)]),
    (
        grid.grid_exact_agreement,
        GRID,
        [("inlier", 2, 3, 0), ("outlier", 1, 1, 1), ("uncertain", 1, 1, 1)],
    ),
    # Centers 1 and 5 have covering radius 3, giving a cell side of 1.06, so point 4 falls in the third cell.
    (
        clustering.auto_radius_outlier_points,
        {"max_neighbors": 2} | CLUSTERS,
        [(4, "uncertain", 1, 4, 3), (5, "outlier", 1, 1, 3)],
    ),
    (
        clustering.kcenter_parameter_sweep,
        {"center_counts": (1, 3), "bucket_counts": (1, 2)},
        [(1, 1, 1, 50), (1, 2, 2, 50), (3, 1, 3, 1), (3, 2, 5, 1)],
    ),
    (
        clustering.center_cluster_profile,
        GRID | CLUSTERS,
        [(1, 1, 4, 3, 1, 1), (2, 5, 1, 0, 0, 1)],
    ),
    (
        clustering.kcenter_after_outlier_removal,
        GRID | CLUSTERS,
        [(1, 1, 0, 0, 2, 0), (2, 3, 1, 0, 2, 0)],
    ),
    (
        frequent.frequent_item_churn,
        {"phi": 0.5},
        [(date(2025, 5, 6), 7, "left", 1, 3), (date(2025, 5, 6), 9, "entered", 3, 1)],
    ),
    (
        frequent.frequent_items_per_stream,
        {"phi": 0.3},
        [(1, 7, 3, 6, True), (1, 8, 2, 6, False), (None, 9, 3, 4, True)],
    ),
    (
        frequent.support_threshold_sweep,
        {"phis": (0.2, 0.4, 0.5)},
        [(0.2, 10, 3, 10), (0.4, 10, 2, 8), (0.5, 10, 0, 0)],
    ),
    (
        frequent.frequent_item_sequences,
        {"phi": 0.1},
        [("7,8", 2, 2, 0.5), ("7,8,7", 3, 2, 1), ("8,7", 2, 2, 1), ("9,9", 2, 2, 0.5)],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize(
    ("analysis", "settings", "expected"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_result_matches_hand_computed_rows(spark, folder, analysis, settings, expected):
    assert collect_sorted_rows(analysis(spark, folder, **settings)) == [
        pytest.approx(row) for row in expected
    ]


def test_tuning_scores_each_setting_and_saves_the_best(spark, folder, tmp_path):
    """Neighbor counts, including the probe itself, are 4, 2 and 1 for training and 2 and 1 for the holdout set."""
    scores_df = outliers.outlier_threshold_tuning(
        spark, folder, str(tmp_path), (UNIT,), (1, 2, 4)
    )
    assert collect_sorted_rows(scores_df) == [
        (UNIT, 1, 2 / 3, 1, False),
        (UNIT, 2, 1, 2 / 3, True),
        (UNIT, 4, 4 / 5, 2 / 3, False),
    ]
    assert collect_sorted_rows(spark.read.json(f"{tmp_path}/chosen"), "d", "m") == [
        (UNIT, 2)
    ]
