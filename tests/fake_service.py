"""An in-process stand-in for the timetable service, used by the lookup tests.

Every answer here is made up for the tests.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field


def timetable(number, date, train_type="IC", delay_s=120):
    return {
        "trainNumber": number,
        "departureDate": date,
        "operatorShortCode": "op",
        "trainType": train_type,
        "cancelled": False,
        "timeTableRows": [
            {"stationShortCode": "AAA", "type": "DEPARTURE", "trainStopping": True,
             "scheduledTime": f"{date}T08:00:00.000Z", "actualTime": f"{date}T08:0{delay_s // 60}:00.000Z"},
            {"stationShortCode": "BBB", "type": "ARRIVAL", "scheduledTime": f"{date}T09:00:00.000Z"},
        ],
    }


@dataclass(frozen=True)
class FakeTransport:
    """Answers from a fixed table of path -> (status, body, error)."""

    answers: dict = field(default_factory=dict)

    def open(self):
        answers = dict(self.answers)

        def get(path):
            return answers.get(path, (404, '{"queryString":"not found"}', None))

        return get


def answers_for(date):
    return {
        f"trains/{date}/1": (200, json.dumps([timetable(1, date)]), None),
        f"trains/{date}/2": (200, json.dumps([timetable(2, date, delay_s=300), timetable(99, date)]), None),
        f"trains/{date}/3": (200, "[]", None),
        f"trains/{date}/4": (200, json.dumps(timetable(4, date)), None),
        f"trains/{date}/5": (200, '[{"trainNumber": 5, "departureDate"', None),
        f"trains/{date}/6": (429, "Too many requests", None),
        f"trains/{date}/7": (500, None, None),
        f"trains/{date}/8": (None, None, "ReadTimeout: read timed out (10 s)"),
    }
