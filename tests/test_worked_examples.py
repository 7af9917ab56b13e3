"""Test the standard jobs on small inputs against hand-calculated results for boundary cases."""

import datetime
import math

import pytest

from dockwatch import plans
from tests.awkward import write_dataset
from tests.support import timestamp_at, line, rows_of, sort_key

# Distance covered by 0.001 degrees of longitude at the equator.
STEP_METRES = 6_371_000 * math.radians(0.001)


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 May 2017."""
    return datetime.date(2017, 4, 30) + datetime.timedelta(day_number)


def timestamp_on_day(day_number: int, time: str = "06:00") -> datetime.datetime:
    return timestamp_at(f"{day(day_number)} {time}")


def make_polls(station: str, bikes_by_time: dict[str, int | None]) -> list[tuple]:
    return [
        (station, timestamp_at(time), bikes) for time, bikes in bikes_by_time.items()
    ]


def make_runouts(
    station: str, counts_by_day: dict[int, int], time: str = "06:00"
) -> list[tuple]:
    return [
        (station, timestamp_on_day(day_number, time), 0)
        for day_number, count in counts_by_day.items()
        for _ in range(count)
    ]


def make_register_entry(
    station: str,
    time=timestamp_on_day(-30),
    district="North",
    capacity=20,
    steps_east=0,
) -> tuple:
    return station, district, steps_east / 1000, 0.0, capacity, time, None


def _make_reading(reading_id: int, station, time, bikes, docks=9, status="0") -> tuple:
    return (
        reading_id,
        status,
        station,
        0.0,
        0.0,
        time,
        bikes,
        docks,
        1,
        time or timestamp_on_day(1),
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given rows, assigning sequential IDs in input order."""

    def run_job(
        job_name: str, readings=(), lines=(), register=(), **tables
    ) -> list[tuple]:
        tables["readings"] = [
            _make_reading(row_id, *row) for row_id, row in enumerate(readings)
        ]
        tables["feed_lines"] = [(row_id, *row) for row_id, row in enumerate(lines)]
        tables["station_register"] = [
            (row_id, *row) for row_id, row in enumerate(register)
        ]
        return rows_of(
            plans.catalogue()[job_name](spark, write_dataset(tmp_path, tables))
        )

    return run_job


def approx_rows(*expected: tuple) -> list[tuple]:
    """Sort expected rows to match the result order and wrap floats in pytest.approx."""
    return [
        tuple(
            pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted(expected, key=sort_key)
    ]


def test_bike_totals_accept_only_digit_strings(run):
    counts = ["007", "00", "2", "2", "", "-1", "+3", " 0", "0.0", "1234567890"]
    lines = [line("A", "never", bikes) for bikes in counts] + [
        line("B", bikes="x"),
        "1;A;;;;5;",
    ]
    assert run("station_bike_totals", lines=[("f", text) for text in lines]) == [
        ("A", 11, 4, 2.75)
    ]


def test_full_episodes_split_on_gaps_over_five_minutes(run):
    readings = [
        ("A", timestamp_at(time), 9, 0) for time in ("06:00", "06:05", "06:10:01")
    ]
    readings += [
        ("A", timestamp_at("06:07"), 9, None),
        ("A", timestamp_at("06:08"), 9, 0, "1"),
    ]
    result = [row[:4] for row in run("full_station_episodes", readings)]
    assert result == [
        ("A", timestamp_at("06:00"), timestamp_at("06:05"), 2),
        ("A", timestamp_at("06:10:01"), timestamp_at("06:10:01"), 1),
    ]


def test_out_of_service_periods_ignore_null_statuses_and_apply_corrections(run):
    hourly_statuses = [
        ("01", "1"),
        ("02", None),
        ("03", "00"),
        ("04", "1"),
        ("04", "0"),
        ("05", ""),
    ]
    readings = [
        ("A", timestamp_at(f"{hour}:00"), 1, 1, status)
        for hour, status in hourly_statuses
    ]
    assert run("out_of_service_periods", readings) == [
        ("A", timestamp_at("01:00"), timestamp_at("03:00"), timestamp_at("04:00"), 2),
        ("A", timestamp_at("05:00"), timestamp_at("05:00"), None, 1),
    ]


def test_register_coverage_reports_all_four_categories(run):
    register = [
        make_register_entry("A", timestamp_on_day(1)),
        make_register_entry("B", timestamp_on_day(1, "06:00:01")),
        make_register_entry("D"),
    ]
    result = run(
        "register_coverage_audit",
        [(station, timestamp_on_day(1), 1) for station in "ABC"],
        register=register,
    )
    assert [(row[0], row[1], row[-1]) for row in result] == [
        ("A", 1, "covered"),
        ("B", 1, "registered_late"),
        ("C", 1, "unregistered"),
        ("D", 0, "never_seen"),
    ]


def test_name_variants_exclude_known_aliases(run):
    names = ["Mill's Café"] * 3 + [
        "mill\u2019s  cafe\u0301 ",
        "MILL'S CAFÉ",
        "Mill's Cafe",
    ]
    aliases = [("MILL'S CAFÉ", "Mill's Café", timestamp_on_day(1))]
    readings = [(name, timestamp_on_day(1), 1) for name in names]
    result = run("unlisted_name_variants", readings, station_aliases=aliases)
    assert result == [(names[3], names[0], 1)]


def test_file_audit_covers_empty_and_unlisted_files(run):
    lines = [
        line("A"),
        line("A"),
        line("", "2-5-2017  7:0:0"),
        line("B", "31-04-2017 6:0:0"),
    ]
    lines += ["", ""]
    result = run(
        "feed_file_audit",
        lines=[("a", text) for text in lines],
        feed_files=[("b", timestamp_on_day(3))],
    )
    assert result == [
        ("a", None, 6, 2, 2, 3, 1, timestamp_on_day(1), timestamp_on_day(2, "07:00")),
        ("b", timestamp_on_day(3), 0, 0, 0, 0, 0, None, None),
    ]


def test_missing_feed_day_counts_lines_delivered_in_another_file(run):
    day1_file = "readings_20170501.csv"
    day3_file = "readings_20170503.csv"
    files = [
        (file_name, timestamp_on_day(9))
        for file_name in (
            day1_file,
            day3_file,
            "readings_20170532.csv",
            f"{day3_file}.bak",
        )
    ]
    lines = [
        (day1_file, line("A", "01-05-2017 23:59:59")),
        (day1_file, line("A", "02-05-2017 00:00:00")),
    ]
    result = run(
        "missing_feed_days", lines=[*lines, (day3_file, line("A"))], feed_files=files
    )
    assert result == [(day(1), True, 1, 1), (day(2), False, 0, 1), (day(3), True, 0, 0)]


def test_overlap_counts_distinct_well_formed_lines(run):
    stations_by_file = {"b": "AAB", "a": "ACD", "c": "a"}
    lines = [
        (file_name, text)
        for file_name, stations in stations_by_file.items()
        for text in [*map(line, stations), "bad"]
    ]
    assert run("redelivered_file_overlap", lines=lines) == [("a", "b", 1, 0.5)]


def test_reporting_gap_requires_at_least_600_seconds(run):
    readings = make_polls(
        "A", dict.fromkeys(["06:00", "06:09:59.9", "06:19:59.9", "06:34:59.8"])
    )
    assert run("reporting_gaps", readings) == [
        ("A", timestamp_at("06:09:59.9"), timestamp_at("06:19:59.9"), 600, 1),
        ("A", timestamp_at("06:19:59.9"), timestamp_at("06:34:59.8"), 899, 1),
    ]


def test_stuck_counter_requires_twelve_readings_and_a_full_day(run):
    def make_constant_readings(
        station: str, first_day_count: int, end_time: str
    ) -> list[tuple]:
        times = [
            *[timestamp_at(f"06:{minute:02d}") for minute in range(first_day_count)],
            timestamp_on_day(2, end_time),
        ]
        return [(station, time, 0) for time in times]

    readings = (
        make_constant_readings("A", 11, "06:00")
        + make_constant_readings("B", 10, "09:00")
        + make_constant_readings("C", 11, "05:59:59")
    )
    result = run("stuck_counter_runs", [("A", timestamp_at("06:03"), 5), *readings])
    assert result == [("A", timestamp_on_day(1), timestamp_on_day(2), 0, 12)]


def test_capacity_audit_uses_capacity_as_of_reading_time(run):
    capacity_history = [("06:00", 5), ("06:00", 10), ("08:00", None)]
    register = [
        make_register_entry("A", timestamp_at(time), capacity=capacity)
        for time, capacity in capacity_history
    ]
    readings = make_polls(
        "A", {"05:59:59": 1, "06:00": 1, "07:00": 2, "07:30": 0, "08:00": 1}
    )
    result = run(
        "capacity_mismatch_audit",
        [*readings, ("A", timestamp_on_day(2), 1, -1)],
        register=register,
    )
    assert result == [("A", day(1), 5, 2, 1, 1, 1)]


def test_top_stations_deduplicate_timestamps_across_sources(run):
    lines = [
        ("f", line("B")),
        ("f", line("B", "2-5-2017 6:0:0")),
        ("f", line("C", "bad")),
    ]
    result = run(
        "all_time_top_stations",
        make_runouts("B", {1: 3}) + make_runouts("A", {1: 1, 2: 1}),
        lines,
    )
    assert result == [(1, "A", 2), (2, "B", 2)]


def test_rate_ranking_requires_at_least_100_readings(run):
    readings = [
        ("A", timestamp_on_day(1), 0, None),
        ("A", timestamp_on_day(1), 5, 0),
    ] * 50 + make_runouts("C", {1: 99})
    readings += [
        ("B", timestamp_on_day(1), 0),
        ("B", timestamp_on_day(1), 1),
        ("B", timestamp_on_day(1), -1),
    ] * 60
    assert run("empty_and_full_rates", readings) == [
        ("A", 100, 50, 50, 0.5, 0.5, 1),
        ("B", 120, 60, 0, 0.5, 0.0, 1),
        ("C", 99, 99, 0, 1.0, 0.0, None),
    ]


def test_weekly_movement_looks_back_one_calendar_week(run):
    readings = make_runouts("A", {7: 1, 8: 2}) + make_runouts("B", {1: 2, 15: 1})
    assert run("weekly_rank_movement", readings) == [
        (day(1), "A", 1, 2, 0, None, None),
        (day(1), "B", 2, 1, 0, None, None),
        (day(8), "A", 2, 1, 1, 2, 1),
        (day(15), "B", 1, 1, 0, None, None),
    ]


def test_concentration_breaks_ties_by_name(run):
    readings = (
        make_runouts("b", {1: 1})
        + make_runouts("C", {1: 1})
        + make_runouts("d", {1: 2})
    )
    result = run("runout_concentration", readings)
    assert result == approx_rows(
        ("d", 1, 2, 2, 50.0), ("C", 2, 1, 3, 75.0), ("b", 3, 1, 4, 100.0)
    )


def test_rollup_uses_district_as_of_reading_time(run):
    readings = [
        ("A", timestamp_on_day(1, "23:59:59"), 0),
        ("A", timestamp_on_day(2, "00:00"), 0),
        ("A", timestamp_on_day(9), 3),
    ]
    assert run(
        "district_runout_rollup",
        readings,
        register=[make_register_entry("A", timestamp_on_day(2, "00:00"))],
    ) == approx_rows(
        ("station", "unknown", "A", 1, 1, 1.0),
        ("station", "North", "A", 2, 1, 0.5),
        ("district", "unknown", None, 1, 1, 1.0),
        ("district", "North", None, 2, 1, 0.5),
        ("network", None, None, 3, 2, 2 / 3),
    )


def test_renamed_stations_are_grouped_under_latest_name(run):
    renames = [
        ("A", "B", 1),
        ("B", "D", 2),
        ("A", "C", 2),
        ("E", "E", 3),
        ("A", None, 4),
    ]
    readings = (
        make_runouts("A", {1: 1})
        + make_runouts("D", {1: 1})
        + make_runouts("E", {1: 2})
    )
    aliases = [
        (old_name, new_name, timestamp_on_day(day_number))
        for old_name, new_name, day_number in renames
    ]
    result = run("renamed_station_ranking", readings, station_aliases=aliases)
    assert result == [("C", 2, 2, 1), ("E", 1, 2, 1)]


AROUND_SUNDAY_MIDNIGHT = [
    *make_runouts("A", {7: 2}, "23:59:59"),
    *make_runouts("A", {1: 1, 8: 1}, "00:00"),
    *make_runouts("A", {3: 1}),
    *make_runouts("B", {3: 1}),
    ("B", timestamp_on_day(3), 4),
]


def test_slot_profiles_assign_same_rank_to_ties(run):
    assert run("all_station_slot_profiles", AROUND_SUNDAY_MIDNIGHT) == approx_rows(
        ("A", "Sunday_23", 2, 5, 40.0, 1),
        ("A", "Monday_0", 2, 5, 40.0, 1),
        ("A", "Wednesday_6", 1, 5, 20.0, 3),
        ("B", "Wednesday_6", 1, 1, 100.0, 1),
    )


def test_network_rates_include_all_slots(run):
    result = run("network_slot_rates", AROUND_SUNDAY_MIDNIGHT)
    assert len(result) == 168
    assert {("Wednesday_6", 3, 2, 2, 2 / 3), ("Monday_1", 0, 0, 0, None)} < set(result)


def test_peak_window_wraps_around_week_and_breaks_ties_by_earliest_start(run):
    assert run("top_station_peak_slots", AROUND_SUNDAY_MIDNIGHT) == approx_rows(
        (1, "A", 5, "Sunday_22", 4, 80.0), (2, "B", 1, "Wednesday_4", 1, 100.0)
    )


def test_worst_ten_percentages_use_total_across_all_stations(run):
    result = run(
        "worst_stations_per_slot",
        [(station, timestamp_on_day(1), 0) for station in "KJIHGFEDCBA"],
    )
    ranked_stations = enumerate("ABCDEFGHIJ", 1)
    assert result == approx_rows(
        *[("Monday_6", rank, station, 1, 100 / 11) for rank, station in ranked_stations]
    )


def test_rolling_week_counts_calendar_days(run):
    readings = [*make_runouts("A", {1: 2, 8: 1}), ("A", timestamp_on_day(7), 5)]
    assert run("rolling_week_runouts", readings) == approx_rows(
        ("A", day(1), 2, 1, 2, 2, 1.0),
        ("A", day(7), 0, 2, 3, 2, 2 / 3),
        ("A", day(8), 1, 2, 2, 1, 0.5),
    )


def test_streak_requires_three_consecutive_days(run):
    readings = make_runouts("A", {0: 1, 1: 2, 2: 1, 4: 1, 5: 1})
    assert run("chronic_runout_streaks", readings) == [("A", day(0), day(2), 3, 4)]


def test_trend_uses_days_with_at_least_six_readings(run):
    stocked_readings = [("A", timestamp_on_day(1), 1)] * 6 + [
        ("A", timestamp_on_day(2), 1)
    ] * 3
    # 1 May is day 42 on the regression's time axis.
    result = run(
        "station_runout_trend", stocked_readings + make_runouts("A", {2: 3, 3: 6, 4: 5})
    )
    assert result == approx_rows(("A", 3, 0.5, -21.0, 0.5))


def test_unusual_day_requires_anomaly_score_above_three(run):
    readings = make_runouts("A", dict(enumerate([1, 1, 1, 1, 1, 4, 5]))) + make_runouts(
        "B", {1: 1, 2: 99}
    )
    assert run("unusual_runout_days", readings) == [("A", day(6), 5, 1.0, 0.0, 4.0)]


def test_reports_apply_date_range_and_gap_threshold_per_request(run):
    times = [
        timestamp_on_day(1, "23:55"),
        timestamp_on_day(2, "00:00"),
        timestamp_on_day(2, "00:00"),
        timestamp_on_day(2, "00:05:01"),
    ]
    request_params = [
        (None, None, None),
        (day(2), None, 6),
        (None, day(2), -1),
        (day(2), day(1), 5),
    ]
    requests = [
        (request_id, "A", *params) for request_id, params in enumerate(request_params)
    ]
    readings = [("A", time, 0) for time in times]
    assert run("requested_station_reports", readings, report_requests=requests) == [
        (0, 4, 2, times[0], times[3]),
        (1, 3, 1, times[1], times[3]),
        (2, 4, 3, times[0], times[3]),
        (3, 0, 0, None, None),
    ]


TWO_EPISODES = make_polls("A", {"06:00": 0, "06:02": 7, "06:05": 0, "06:10:00.5": 0})


def test_episodes_are_ranked_by_duration(run):
    assert run("all_station_episodes", TWO_EPISODES) == [
        ("A", timestamp_at("06:00"), timestamp_at("06:05"), 2, 600, 1),
        ("A", timestamp_at("06:10:00.5"), timestamp_at("06:10:00.5"), 1, 300, 2),
    ]


def test_median_episode_duration_is_not_interpolated(run):
    assert run("episode_length_stats", TWO_EPISODES) == [
        ("Monday_6", 2, 450.0, 300, 600, 600)
    ]


def test_peak_outages_use_half_open_intervals_and_span_midnight(run):
    readings = make_polls("A", {"23:50": 0}) + make_polls("B", {"23:55": 0, "23:56": 0})
    readings += make_polls("C", {"23:58": 0})
    result = run("peak_simultaneous_outages", readings)
    assert result == [
        (day(1), 2, timestamp_at("23:58")),
        (day(2), 2, timestamp_on_day(2, "00:00")),
    ]


def test_time_to_refill_is_null_when_never_refilled(run):
    readings = make_polls("A", {"06:00": 0, "09:00": 0, "09:00:01.9": 4, "10:00": 0})
    assert run("time_to_refill", readings) == [
        ("A", timestamp_at("06:00"), timestamp_at("09:00:01.9"), 4, 10_801, 2),
        ("A", timestamp_at("10:00"), None, None, None, 1),
    ]


def test_reading_duration_is_split_at_midnight(run):
    result = run(
        "daily_empty_time", make_polls("A", {"06:00": 2, "23:57": 8, "23:58": 0})
    )
    assert result == approx_rows(
        ("A", day(1), 480.0, 120.0, 2.25), ("A", day(2), 180.0, 180.0, 0.0)
    )


def test_change_of_five_bikes_counts_as_rebalancing(run):
    bikes_by_time = {
        "05:55": 9,
        "06:05": 5,
        "06:10": 0,
        "06:15": 1,
        "06:25:01": 9,
        "06:30": 14,
    }
    assert run("hourly_bike_flows", make_polls("A", bikes_by_time)) == [
        ("A", timestamp_at("06:00"), 4, 4, 1, 5, 5)
    ]


def test_grid_forward_fills_for_under_30_minutes(run):
    result = run("five_minute_grid", make_polls("A", {"05:56": 1, "06:00": 2}))
    assert result == [
        ("A", timestamp_at(f"06:{minute:02d}"), 2, timestamp_at("06:00"))
        for minute in range(0, 30, 5)
    ]


STREET_REGISTER = [
    make_register_entry("A"),
    make_register_entry("B", steps_east=4),
    make_register_entry("C", steps_east=8),
    make_register_entry("D", steps_east=13),
]


def test_neighbour_runouts_match_on_time_bucket_not_timestamp(run):
    readings = make_polls("A", {"06:00": 0, "06:05": 0}) + make_polls(
        "B", {"06:04:59": 0, "06:10": 0}
    )
    readings += make_polls("C", {"06:05": 0}) + make_polls("D", {"06:05": 0})
    result = run("neighbour_co_runouts", readings, register=STREET_REGISTER)
    assert result == approx_rows(("A", "B", 4 * STEP_METRES, 1, 1 / 3))


def test_nearest_station_breaks_ties_by_name(run):
    readings = [
        (station, timestamp_at("06:04"), bikes)
        for station, bikes in zip("ABCDE", [3, 0, 7, 0, 0])
    ]
    result = run(
        "nearest_stocked_station",
        [*readings, ("A", timestamp_at("06:01"), 0)],
        register=STREET_REGISTER,
    )
    unmatched_rows = [
        (station, timestamp_at("06:00"), None, None, None) for station in "DE"
    ]
    assert result == approx_rows(
        ("B", timestamp_at("06:00"), "A", 4 * STEP_METRES, 3), *unmatched_rows
    )


def test_shortage_zones_are_connected_components(run):
    readings = [(station, timestamp_on_day(1), 0) for station in "ABCD"] * 10 + [
        ("B", timestamp_on_day(1), 1)
    ] * 90
    result = run(
        "shortage_zones",
        readings + make_runouts("E", {1: 9}),
        register=[*STREET_REGISTER, make_register_entry("E")],
    )
    assert result == [*[(station, "A", 3, 30) for station in "ABC"], ("D", "D", 1, 10)]


def test_register_history_starts_new_period_when_value_reverts(run):
    capacity_history = [(1, 9), (2, 5), (2, 9), (3, None), (4, None), (5, 9)]
    register = [
        make_register_entry("A", timestamp_on_day(day_number), capacity=capacity)
        for day_number, capacity in capacity_history
    ]
    assert run("register_change_history", register=register) == [
        ("A", timestamp_on_day(1), timestamp_on_day(3), 1, "North", 9),
        ("A", timestamp_on_day(3), timestamp_on_day(5), 2, "North", None),
        ("A", timestamp_on_day(5), None, 3, "North", 9),
    ]


def test_capacity_effect_excludes_day_of_change(run):
    register = [
        make_register_entry("A"),
        make_register_entry("A", timestamp_on_day(5), capacity=None),
        make_register_entry("A", timestamp_on_day(10), capacity=30),
    ]
    readings = [
        *make_runouts("A", {2: 5, 3: 1, 10: 5, 17: 1}),
        ("A", timestamp_on_day(11), 4),
        ("B", timestamp_on_day(9), 4),
    ]
    result = run(
        "capacity_change_effect",
        readings + make_runouts("B", {11: 1}),
        register=register,
    )
    assert result == [("A", timestamp_on_day(10), 20, 30, 1.0, 0.5, 0.0, 1.0, -1.5)]


def test_bike_quantiles_are_not_interpolated(run):
    readings = [("A", timestamp_on_day(i), i) for i in range(-1, 10)]
    assert run("approx_bike_quantiles", readings) == [("A", 6, 10, 0, 4, 8)]


def test_runout_probability_compounds_over_twelve_steps(run):
    readings = make_polls(
        "A", {"06:00": 14, "06:05": 1, "06:10": 1, "06:15": 0, "06:20": 5, "06:30": 0}
    )
    result = run("empty_within_hour_chance", readings)
    assert result == approx_rows(("A", 1, 2, 1 - 0.5**12), ("A", 10, 1, 1 - 0.5**11))


def test_survival_curve_counts_outages_at_risk_until_censored(run):
    readings = make_polls("A", {"06:00": 0, "06:05:59": 3}) + make_polls(
        "B", {"06:00": 0, "06:10": 3}
    )
    readings += make_polls("C", {"06:00": 0, "06:07": 0, "06:17:01": 3})
    assert run("refill_survival_curve", readings) == approx_rows(
        (5, 3, 1, 2 / 3), (10, 1, 1, 0.0)
    )
