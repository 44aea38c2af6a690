"""Reading physical plans."""

from __future__ import annotations

import contextlib
import io
import re
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame

_stdout_lock = threading.Lock()


class Exchange(NamedTuple):
    columns: list[str]
    partitioning: str


def capture_plan(frame: DataFrame) -> str:
    with _stdout_lock, contextlib.redirect_stdout(io.StringIO()) as printed:
        frame.explain("formatted")
    return printed.getvalue()


def parse_exchanges(plan: str) -> list[Exchange]:
    """The shuffles and broadcasts of a plan, each with the columns that it moves."""
    found = re.findall(
        r"\) (?:Broadcast)?Exchange\nInput[^:]*: \[(.*)\]\nArguments: (.*)", plan
    )
    return [
        Exchange(re.findall(r"(\w+)#", columns), partitioning)
        for columns, partitioning in found
    ]
