"""Rows for raw tables, made up for the tests."""

import datetime as dt

from mercato.sources.raw import SCHEMAS


def made_up(name, **values):
    """A row of a raw table with made-up loader columns."""
    day = dt.datetime(2018, 1, 1)
    defaults = {"updated_at": day, "_sdc_sequence": 1, "is_deleted": False, "batch_name": "nightly_20180101"}
    return tuple((defaults | values).get(c) for c in SCHEMAS[name].names)
