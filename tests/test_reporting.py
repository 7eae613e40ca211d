"""Reporting lines against walking up from every employee, with circles and unknown managers."""

import random

import pytest

from tillroll.plans.reporting import reporting_lines


def walked(staff: dict[int, tuple[int | None, int]]) -> dict[int, tuple]:
    lines, ends = {}, {}
    for who in staff:
        line, at = [], staff[who][0]
        while at in staff and at not in line:
            line.append(at)
            at = staff[at][0]
        lines[who], ends[who] = line, at not in staff
    result = {}
    for who in staff:
        under = [x for x in staff if x != who and who in lines[x]]
        way = (len(lines[who]), (lines[who] or [who])[-1]) if ends[who] else (None, None)
        result[who] = (sum(x != who and staff[x][0] == who for x in staff), len(under), sum(staff[x][1] for x in under), *way)
    return result


def chain(n: int) -> dict:
    return {i: (i - 1 if i else None, i) for i in range(n)}


def circle(n: int, tail: int) -> dict:
    return {i: ((i + 1) % n if i < n else i - 1, 10 + i) for i in range(n + tail)}


def scattered(seed: int) -> dict:
    draw = random.Random(seed)
    return {i: (draw.choice([None, 999, *range(60)]), draw.randrange(100)) for i in range(60)}


@pytest.mark.parametrize("staff", [{}, {1: (None, 5)}, {1: (1, 5), 2: (1, 6)}, chain(21), circle(11, 0), circle(3, 9), scattered(1), scattered(2)])
def test_lines_match_walking_up(spark, staff):
    rows = [(who, boss, pay) for who, (boss, pay) in staff.items()]
    found = reporting_lines(spark.createDataFrame(rows, "employee_id long, manager_id long, salary long")).collect()
    assert len(found) == len(staff)
    assert {r[0]: tuple(r[1:]) for r in found} == walked(staff)
