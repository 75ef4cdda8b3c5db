import pytest

from cohortsmith import Eligibility, InvalidJobError, MissingColumnError
from cohortsmith.operators import filters
from tests.support import collect_values


@pytest.fixture(scope="module")
def rows(frame):
    return frame(
        "id int, site string, den bigint, talk_seconds double",
        (1, "north", 5, 2500.0),
        (2, "TRN_east", 5, 3000.0),
        (3, "Zürn.holt", 0, 100.0),
        (4, "west_trn", 100, 2000.0),
        (5, None, None, None),
        (6, "south", 7, float("nan")),
    )


def ids(df):
    return sorted(collect_values(df, "id"))


@pytest.mark.parametrize(
    ("limit", "kept"),
    [
        (None, [1, 2, 3, 4, 5, 6]),
        (0, [1, 2, 3, 4, 6]),
        (5, [1, 2, 4, 6]),
        (5.9, [1, 2, 4, 6]),
    ],
)
def test_denominator_limit_is_inclusive(rows, limit, kept):
    assert ids(filters.validity_filter(rows, limit)) == kept


@pytest.mark.parametrize(
    ("needles", "regex", "kept"),
    [
        (["trn"], False, [1, 3, 5, 6]),
        (["no", None], False, [2, 3, 4, 5, 6]),
        (["ZÜRN"], False, [1, 2, 4, 5, 6]),
        (["."], False, [1, 2, 4, 5, 6]),
        (["^ZÜ|TH$"], True, [2, 4, 5]),
    ],
)
def test_site_exclusions_ignore_case_and_keep_null_sites(rows, needles, regex, kept):
    assert ids(filters.exclude_contains(rows, needles, regex=regex)) == kept


@pytest.mark.parametrize(
    ("op", "value", "kept"),
    [
        (">=", 2000, [1, 2, 4]),
        (">", 2000, [1, 2]),
        ("<=", 2000, [3, 4]),
        ("<", 2000, [3]),
        ("==", 2000, [4]),
        ("!=", 2000, [1, 2, 3, 5, 6]),
        ("==", None, []),
        ("!=", None, [1, 2, 3, 4, 5, 6]),
    ],
)
def test_only_not_equal_keeps_null_and_nan(rows, op, value, kept):
    rule = {"column": "talk_seconds", "op": op, "value": value}
    assert ids(filters.column_filters(rows, [rule])) == kept


@pytest.mark.parametrize("blank", [None, []])
def test_empty_eligibility_is_noop_without_site_column(rows, blank):
    assert (
        filters.eligibility_filter(rows.drop("site"), Eligibility(blank, blank)).count()
        == 6
    )


@pytest.mark.parametrize(
    "rule",
    ["den > 1", "a>1", {"op": ">"}, {"column": "den"}, ("den", "=>", 1), ("", ">", 1)],
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(InvalidJobError):
        Eligibility(rules=[rule])


def test_filters_raise_on_missing_columns(rows):
    id_only_df = rows.select("id")
    with pytest.raises(KeyError, match="den"):
        filters.validity_filter(id_only_df, 1)
    with pytest.raises(MissingColumnError, match="site"):
        filters.exclude_contains(id_only_df, ["trn"])
    with pytest.raises(MissingColumnError, match="calc"):
        filters.column_filters(id_only_df, [("calc", ">", 1)])


def test_segment_predicates_exclude_nulls(rows):
    assert ids(filters.segment_filter(rows, filters.Segment(deny={"den": [5]}))) == [
        3,
        4,
        6,
    ]
    nested_segment = filters.Segment(
        unlike={"site": "%trn%"},
        either=[
            filters.Segment(allow={"den": [0, 100]}),
            filters.Segment(like={"site": "no%"}),
        ],
    )
    assert ids(filters.segment_filter(rows, nested_segment)) == [1, 3]
