"""Small edge-case inputs for each job, with hand-computed expected results.

All people, contact details and malformed files are synthetic test data.
"""

from collections.abc import Callable
from typing import NamedTuple

from tests.support.bank import Bank


class Example(NamedTuple):
    """A job test case: ``fill`` populates a bank and returns the expected rows for ``columns``."""

    columns: list[str]
    fill: Callable[[Bank], list[tuple]]


EXAMPLES: dict[str, Example] = {}


def example(job_name: str, columns: str) -> Callable:
    def register(func: Callable[[Bank], list[tuple]]) -> Callable:
        EXAMPLES[job_name] = Example(columns.split(), func)
        return func

    return register
