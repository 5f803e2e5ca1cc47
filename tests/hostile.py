"""Generate a synthetic event log with far more data quality issues than production data.

Columns have low cardinality, so ties are common. Every column has nulls, one hot order id holds a
third of the rows, one row is duplicated hundreds of times, and timestamps cluster around month
boundaries and a daylight saving time gap.
"""

import random
from datetime import datetime, timedelta

from lastleg.sources.exports import HEADER
from tests.support import HAPPY_PATH, STATUSES, Event

EDGE_CASE_REQUESTORS = ["café-1", "CAFE-1", "café-1 ", "", "é" * 50, "🛵" * 51]
REQUESTORS = [*(f"shop-{i}" for i in range(9)), *EDGE_CASE_REQUESTORS]
PARTNERS = [*(f"C{i}" for i in range(9)), "c1", " ", "～", "🛵" * 50, "x" * 51]
PINS = [
    "010001",
    "010001",
    "010002",
    "011001",
    "520001",
    "999999",
    "",
    "0123456789",
    "01234567890",
]
EDGE_CASE_STATUSES = [
    None,
    "",
    "Lost",
    "delivered",
    "Cancélled",
    "PENDINGASSIGNMENT",
    "Accepted ",
]
START_TIMES = [
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 45),
    datetime(2024, 3, 10, 1, 40),
    datetime(2024, 4, 30, 23, 40),
    datetime(2024, 5, 15, 9),
    datetime(2024, 5, 31, 23, 30),
]
GAP_SECONDS = [0, 0, 1, 59.999999, 60, 60.000001, -90, 300, 600, 600.000001, 900, 3600]
STATUS_SEQUENCES = [
    HAPPY_PATH,
    HAPPY_PATH,
    HAPPY_PATH[1:],
    [*HAPPY_PATH[:2], "Dropped", *HAPPY_PATH],
    [*HAPPY_PATH[:3], "Dropped"],
    [
        *HAPPY_PATH[:4],
        "DelayedatPickup",
        "DelayedatPickup",
        *HAPPY_PATH[4:],
        "Cancelled",
    ],
    [*HAPPY_PATH[:7], "DeliveryFailed", "ReturningtoStore", "Returned"],
    [*HAPPY_PATH[:7], "DeliveryFailed", "DeliveryFailed", "Delivered", "Returned"],
    [HAPPY_PATH[0], "Cancelled"],
    HAPPY_PATH[:1],
]


def generate_adversarial_events(
    rng: random.Random, num_orders: int = 360
) -> list[Event]:
    events = []
    for order_index in range(num_orders):
        order_id = (
            "HOT"
            if order_index % 3 == 0
            else rng.choice([f"O{order_index}"] * 30 + ["", "o1"])
        )
        base_event = Event(
            order_id, rng.choice(REQUESTORS), rng.choice(PINS), rng.choice(PARTNERS)
        )
        event_time = rng.choice(START_TIMES) + timedelta(
            days=rng.choice([0, 0, 0, -1, -7, -28])
        )
        for status in rng.choice(STATUS_SEQUENCES):
            event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
            if status == "PendingAssignment":
                base_event = base_event._replace(partner_id="")
            elif status == "Accepted":
                base_event = base_event._replace(
                    partner_id=rng.choice(["C0"] * 6 + PARTNERS)
                )
            event = _corrupt_event(
                rng, base_event._replace(status=status, event_time=event_time)
            )
            events += [event] * rng.choice([1, 1, 1, 1, 1, 1, 2, 0])
            if rng.random() < 0.1:
                events.append(
                    event._replace(
                        event_time=event_time
                        + timedelta(seconds=rng.choice(GAP_SECONDS))
                    )
                )
            if rng.random() < 0.3:
                events.append(_corrupt_event(rng, event, 0.3))
    events += [Event("HOT", "shop-0", "010001", "C0", "Accepted", START_TIMES[2])] * 600
    rng.shuffle(events)
    return events


def _corrupt_event(
    rng: random.Random, event: Event, probability: float = 0.04
) -> Event:
    replacements = {
        "order_id": [None],
        "requestor_id": [None] * 5 + REQUESTORS,
        "pin_code": [None] * 4 + PINS,
        "partner_id": [None, ""] * 3 + PARTNERS,
        "status": EDGE_CASE_STATUSES + STATUSES,
        "event_time": [None] * 9 + START_TIMES,
    }
    return event._replace(
        **{
            k: rng.choice(v)
            for k, v in replacements.items()
            if rng.random() < probability
        }
    )


def make_export_line(rng: random.Random, event: Event) -> str:
    """Serialize the event as a CSV line, deliberately malformed in some cases."""
    values = [r"\N" if value is None else str(value) for value in event]
    values[1] += rng.choice([""] * 6 + [', "main"', "\\", "\r"])
    quote_all = rng.random() < 0.3
    line = ",".join(
        '"' + value.replace('"', '""') + '"' if quote_all or "," in value else value
        for value in values
    )
    offset = rng.randrange(len(line))
    malformed_lines = [
        "",
        HEADER,
        line[:offset],
        line + line,
        line + ",",
        f'{line[:offset]}"{line[offset:]}',
    ]
    return rng.choice([line] * 14 + malformed_lines) + rng.choice(
        ["", "", "", "\r", "\r", "\r\r"]
    )


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    events = generate_adversarial_events(rng)
    staged_events = events[: len(events) * 3 // 4]
    late_events = events[len(events) * 3 // 4 :]
    arrivals = [
        (
            i,
            rng.choice([1, 3]),
            (event.event_time or START_TIMES[0]) + _random_delay(rng),
            *event,
        )
        for i, event in enumerate(late_events + rng.sample(events, 150))
    ]
    file_names = ["hub 1.csv", "hub+2%.csv", "north/é=3.csv", "_4", ""]
    lines = [
        (i, rng.choice(file_names), i + 1, make_export_line(rng, event))
        for i, event in enumerate(late_events)
    ]
    return {
        "delivery_events": staged_events,
        "event_arrivals": arrivals,
        "event_file_lines": lines,
        "device_events": [
            (arrival_id, *message) for arrival_id, _, *message in arrivals
        ],
    }


def _random_delay(rng: random.Random) -> timedelta:
    return timedelta(seconds=rng.choice([*GAP_SECONDS, -0.5, 86_400, 3_000_000]))
