"""Delivery log schema and constants: columns, statuses, milestones and the spans between them."""

from typing import NamedTuple

EVENT_COLUMNS = (
    "order_id",
    "requestor_id",
    "pin_code",
    "partner_id",
    "status",
    "event_time",
)
TEXT_COLUMNS = EVENT_COLUMNS[:-1]
EVENT_SCHEMA = (
    "order_id string, requestor_id string, pin_code string, partner_id string, "
    "status string, event_time timestamp_ntz"
)

# Maximum lengths of postal codes and of requestor or partner IDs in reports.
PIN_WIDTH = 10
ID_WIDTH = 50

# Case- and accent-insensitive collation.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI_AI"

# Order statuses, spelled as devices send them.
PENDING = "PendingAssignment"
ACCEPTED = "Accepted"
HEADING_FOR_PICKUP = "HeadingforPickup"
AT_PICKUP = "ArrivedatPickup"
PICKED_UP = "PickedUp"
OUT_FOR_DELIVERY = "OutforDelivery"
AT_DOORSTEP = "ArrivedatDoorStep"
DELIVERED = "Delivered"
DROPPED = "Dropped"
DELAYED = "DelayedatPickup"
FAILED = "DeliveryFailed"
RETURNING = "ReturningtoStore"
RETURNED = "Returned"
CANCELLED = "Cancelled"

# Terminal order statuses, highest precedence first.
TERMINAL_STATUSES = (DELIVERED, RETURNED, CANCELLED)

# Maps each status column in the partner report to the status it counts.
STATUS_TOTALS = {
    "total_pending_assignment": PENDING,
    "total_accepted": ACCEPTED,
    "total_heading_for_pickup": HEADING_FOR_PICKUP,
    "total_arrived_at_pickup": AT_PICKUP,
    "total_picked_up": PICKED_UP,
    "total_out_for_delivery": OUT_FOR_DELIVERY,
    "total_arrived_at_doorstep": AT_DOORSTEP,
    "total_delivered": DELIVERED,
    "total_dropped": DROPPED,
    "total_delayed_at_pickup": DELAYED,
    "total_delivery_failed": FAILED,
    "total_returning_to_store": RETURNING,
    "total_returned": RETURNED,
    "total_cancelled": CANCELLED,
}

# A milestone is the earliest time at which an order had the status.
MILESTONES = {
    "pending_at": PENDING,
    "accepted_at": ACCEPTED,
    "picked_up_at": PICKED_UP,
    "doorstep_at": AT_DOORSTEP,
    "delivered_at": DELIVERED,
}


class Span(NamedTuple):
    """The interval between two milestones."""

    name: str
    start: str
    end: str
    report_column: str

    @property
    def minutes(self) -> str:
        """Name of the column with the span's duration per order, in whole minutes."""
        return f"{self.name}_minutes"


ACCEPT_SPAN = Span("accept", "pending_at", "accepted_at", "time_to_accept")
PICKUP_SPAN = Span("pickup", "accepted_at", "picked_up_at", "time_to_pickup")
DOORSTEP_SPAN = Span(
    "doorstep", "picked_up_at", "doorstep_at", "time_to_arrive_at_doorstep"
)
DELIVER_SPAN = Span("deliver", "pending_at", "delivered_at", "time_to_deliver")
SPANS = (ACCEPT_SPAN, PICKUP_SPAN, DOORSTEP_SPAN, DELIVER_SPAN)
