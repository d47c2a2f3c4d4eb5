from portal_uptake.plans.disclosure import (
    publishable_age_race_table,
    build_suppressed_table,
)
from tests.support import group_rows, compute_activation_rate


def test_small_cells_are_suppressed_and_not_derivable_from_totals(
    spark, data_dir, master_rows
):
    table = publishable_age_race_table(spark, data_dir).collect()
    patients_by_cell = group_rows(master_rows, "birth_year_bin", "omb_race")
    assert sorted(cell[:2] for cell in table) == sorted(patients_by_cell)
    for cell in table:
        patients = patients_by_cell[cell[:2]]
        assert cell.small == any(
            len(group) <= 10
            for group in group_rows(patients, "activated_flag").values()
        )
        assert cell.hidden or not cell.small
        assert cell[-2:] == (
            (None, None)
            if cell.hidden
            else (len(patients), compute_activation_rate(patients))
        )

    margins = [
        *group_rows(table, "birth_year_bin").values(),
        *group_rows(table, "omb_race").values(),
    ]
    assert all(
        sum(cell.hidden for cell in margin) != 1
        for margin in margins
        if len(margin) > 1
    )
    assert sum(cell.hidden and not cell.small for cell in table) <= len(margins)


def get_suppressed_cells(spark, corner_size):
    sizes = {(row, column): 20 for row in "abc" for column in "xyz"} | {
        ("a", "x"): corner_size
    }
    rows = [(*cell, 1) for cell, size in sizes.items() for _ in range(size)]
    patients = spark.createDataFrame(
        rows, "row string, column string, activated_flag int"
    )
    suppressed = build_suppressed_table(patients, "row", "column").filter("hidden")
    return sorted(cell.row + cell.column for cell in suppressed.collect())


def test_one_small_cell_triggers_three_complementary_suppressions(spark):
    assert get_suppressed_cells(spark, corner_size=10) == ["ax", "ay", "bx", "by"]


def test_no_suppression_without_small_cells(spark):
    assert get_suppressed_cells(spark, corner_size=11) == []


def test_suppression_cascades_through_staircase_pattern(spark):
    cells = [(f"{i // 2:02}", f"{(i + 1) // 2:02}") for i in range(24)]
    rows = [(*cell, 1) for cell in cells for _ in range(5 if cell == cells[0] else 20)]
    patients = spark.createDataFrame(
        rows, "row string, column string, activated_flag int"
    )
    assert (
        build_suppressed_table(patients, "row", "column").filter("hidden").count() == 24
    )
