"""Estimate password strength from the minimum-cost segmentation into known patterns.

Costs are in bits (log2 of the number of guesses), so segment costs are additive. The model
follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016).
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import log2
from typing import NamedTuple

# Passwords that attackers try first, in descending order of frequency.
COMMON_PASSWORDS = """
    123456 password 12345678 qwerty 123456789 12345 1234 111111 1234567 dragon 123123 baseball
    abc123 football monkey letmein shadow master mustang michael superman trustno1 jordan jennifer
    hunter buster soccer harley batman andrew tigger sunshine iloveyou charlie robert thomas hockey
    ranger daniel starwars computer michelle jessica pepper freedom ginger princess summer winter
    spring autumn love secret welcome admin root login guest default changeme test pass
""".split()

# Maps leetspeak characters to the letters they represent.
LEET_SUBSTITUTIONS = str.maketrans("4@8310$57!", "aabeiossti")

# QWERTY rows, unshifted and shifted. Each is offset half a key to the right of the row above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: complex(2 * column + row, row)
    for rows in (KEY_ROWS, SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {2, -2, 1 + 1j, -1 + 1j, 1 - 1j, -1 - 1j}

YEAR = r"(?:19|20)\d\d"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DAY_AND_MONTH = f"(?:{DAY}[-./]?{MONTH}|{MONTH}[-./]?{DAY})"
# Maps each date pattern to the approximate number of dates and format variants it covers.
DATE_PATTERN_GUESSES = {
    YEAR: 200,
    f"{YEAR}[-./]?{MONTH}[-./]?{DAY}": 200 * 366 * 4,
    f"{DAY_AND_MONTH}[-./]?{YEAR}": 200 * 366 * 8,
    rf"{DAY_AND_MONTH}[-./]?\d\d": 100 * 366 * 8,
}
REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)

# The cost of guessing which pattern comes next.
PATTERN_BITS = 2.0


class Segment(NamedTuple):
    """A span of the input with its matched pattern and guess cost."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Guess cost model for an attacker who knows the common passwords and a ranked word list."""

    def __init__(self, words: Iterable[str] = ()):
        self.known = {
            word: ("word", log2(rank)) for rank, word in enumerate(words, start=1)
        }
        for rank, password in enumerate(COMMON_PASSWORDS, start=1):
            self.known[password] = ("password", log2(rank))
        self.prefixes = {
            word[:end] for word in self.known for end in range(1, len(word) + 1)
        }

    def segment(self, value: str) -> list[Segment]:
        """Find the minimum-cost segmentation of a value by dynamic programming over its prefixes."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        cost, backpointers = [0.0], [None]
        for end, character in enumerate(value, start=1):
            brute_force = Segment(
                "brute_force", end - 1, end, character_bits(character)
            )
            candidates = [brute_force, *matches_by_end.get(end, ())]
            best = min(
                candidates, key=lambda candidate: cost[candidate.start] + candidate.bits
            )
            cost.append(cost[best.start] + best.bits)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            start = backpointers[end].start
            while (
                start
                and backpointers[end].pattern
                == backpointers[start].pattern
                == "brute_force"
            ):
                start -= 1
            segments.append(
                Segment(backpointers[end].pattern, start, end, cost[end] - cost[start])
            )
            end = start
        return segments[::-1]

    def bits(self, value: str) -> float:
        """Return the total cost, in bits, of a value's minimum-cost segmentation."""
        return sum(segment.bits for segment in self.segment(value))

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield every span of the value that matches a known pattern."""
        for match in chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        ):
            yield match._replace(bits=match.bits + PATTERN_BITS)

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches. Each capital letter or leet substitution doubles the guesses."""
        lowered = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys((lowered, lowered.translate(LEET_SUBSTITUTIONS))):
            for start in range(len(value)):
                end = start + 1
                while (
                    end <= len(value) and (word := variant[start:end]) in self.prefixes
                ):
                    if word in self.known:
                        (pattern, bits), original = self.known[word], value[start:end]
                        n_changes = sum(a != b for a, b in zip(word, original))
                        n_changes = (
                            min(n_changes, 1) if original == word.upper() else n_changes
                        )
                        yield Segment(pattern, start, end, bits + n_changes)
                    end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in REPEAT_PATTERN.finditer(value):
            n_repeats = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.bits(match[1]) + log2(n_repeats)
            )


def character_bits(character: str) -> float:
    """Return a character's brute-force cost by class: digit, lowercase letter or any printable."""
    return log2(10 if character.isdigit() else 26 if character.islower() else 95)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in DATE_PATTERN_GUESSES.items():
        for match in re.finditer(f"(?=({pattern}))", value, re.ASCII):
            yield Segment("date", *match.span(1), log2(guesses))


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length and turns."""
    positions = [KEY_POSITIONS.get(character, complex("nan")) for character in value]
    steps = [current - previous for previous, current in zip(positions, positions[1:])]
    for is_walk, run in groupby(
        range(len(steps)), lambda i: steps[i] in ADJACENT_KEY_OFFSETS
    ):
        if is_walk:
            start, *rest = run
            turns = 1
            for i in rest:
                turns += steps[i] != steps[i - 1]
                bits = log2(len(KEY_POSITIONS) * (i + 2 - start)) + turns * log2(
                    len(ADJACENT_KEY_OFFSETS)
                )
                yield Segment("keyboard", start, i + 2, bits)
