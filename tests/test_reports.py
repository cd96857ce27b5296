from planloom.delivery import reports
from tests.support import (
    at,
    attempt,
    make_capture,
    request,
    table,
    collect_sorted_tuples,
)


def test_run_report_assigns_first_matching_state(spark):
    statuses_by_run = {
        1: [[], []],
        2: [[500], []],
        3: [[200], [400]],
        4: [[503, 200, 500], [409]],
    }
    requests, attempts = [], []
    for run_id, phases in statuses_by_run.items():
        for phase, statuses in enumerate(phases):
            requests.append(request(len(requests), None, run_id=run_id, phase=phase))
            attempts += [
                attempt(len(attempts) + n, len(requests) - 1, status)
                for n, status in enumerate(statuses)
            ]
    report_df = reports.build_run_report(
        table(spark, "catalog_requests", requests * 2),
        table(spark, "delivery_log", attempts),
    )
    assert collect_sorted_tuples(report_df.drop("last_sent_at")) == [
        (1, 0, 0, 2, "not_started", 0),
        (2, 0, 1, 1, "stopped", 0),
        (3, 1, 1, 0, "failed", 1),
        (4, 2, 0, 0, "complete", None),
    ]


def test_slow_response_sets_barrier_for_all_later_phases(spark):
    attempts = [
        attempt(0, 0, 500, phase=0, latency_ms=180_000),
        *(attempt(n, n, 200, phase=n) for n in (1, 2, 3)),
    ]
    violations_df = reports.find_phase_violations(
        table(spark, "delivery_log", attempts * 2)
    )
    assert collect_sorted_tuples(violations_df, "delivery_id", "barrier_at") == [
        (1, at(minutes=3)),
        (2, at(minutes=3)),
    ]


def test_catalog_lag_uses_whole_seconds_across_dst_transition(spark):
    captures = [
        make_capture(1, "d", None, captured_at=at(days=7)),
        make_capture(2, "d", None, captured_at=at(days=20)),
    ]
    accepted_attempt = attempt(
        1, 1, 200, domain="d", phase=3, sent_at=at(days=10, microseconds=999_999)
    )
    lag_df = reports.compute_catalog_lag(
        table(spark, "plan_captures", captures),
        table(spark, "delivery_log", [accepted_attempt]),
    )
    assert collect_sorted_tuples(lag_df) == [
        (1, "d", 1, 3 * 86_400),
        (2, "d", None, None),
    ]
