"""Test change detection between two releases against a pure Python reference implementation."""

from mapstead.plans import changes
from tests.support import plain
from tests.support.tables import assert_rows_equal


def index_releases_by_id(tables):
    return (
        {row["id"]: row for row in tables.rows(name)}
        for name in ("places", "raw_places_next")
    )


def canonical(value):
    """Normalize a value for comparison. Arrow returns maps as lists of tuples, so sort those."""
    if isinstance(value, dict):
        return {name: canonical(item) for name, item in value.items()}
    if isinstance(value, list):
        items = list(map(canonical, value))
        return sorted(items) if value and isinstance(value[0], tuple) else items
    return repr(value)


def test_release_diff_places(spark, tables):
    old, new = index_releases_by_id(tables)
    expected = [
        (key, "removed", old[key]["version"], None, None) for key in old.keys() - new
    ]
    expected += [
        (key, "added", None, new[key]["version"], None) for key in new.keys() - old
    ]
    for before, after in ((old[key], new[key]) for key in old.keys() & new):
        if changed_columns := ",".join(
            c for c in before if canonical(before[c]) != canonical(after[c])
        ):
            expected.append(
                (
                    before["id"],
                    "changed",
                    before["version"],
                    after["version"],
                    changed_columns,
                )
            )
    assert_rows_equal(changes.release_diff_places(spark, tables.folder), expected)


def test_moved_places(spark, tables):
    (old, new), expected = index_releases_by_id(tables), []
    for before, after in ((old[key], new[key]) for key in old.keys() & new):
        positions = (before.position, after.position)
        versions = (before["version"], after["version"])
        if all(positions) and (distance_m := plain.haversine_m(*positions)) >= 1:
            version_increased = None not in versions and versions[0] < versions[1]
            expected.append(
                (
                    before["id"],
                    *positions[0],
                    *positions[1],
                    distance_m,
                    version_increased,
                )
            )
    assert_rows_equal(changes.moved_places(spark, tables.folder), expected)
