"""Pit plan optimization for a single race, given its wear lines.

Spark fits the wear lines and distributes the races; this small dynamic program runs once per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np


class WearLine(NamedTuple):
    """A compound's linear lap time model, ``c0 + c1 * tire life``, valid up to ``max_tire_life``."""

    tire_compound: str
    c0: float
    c1: float
    max_tire_life: int

    def run_times(self, laps: int, age: int = 0) -> np.ndarray:
        """Return total times for 0 to ``laps`` laps from tire ``age``; inf past ``max_tire_life``."""
        lengths = np.arange(laps + 1, dtype=float)
        times = lengths * (self.c0 + self.c1 * (age + (lengths + 1) / 2))
        return np.where(
            (age + lengths <= self.max_tire_life) | (lengths == 0), times, np.inf
        )


class Plan(NamedTuple):
    """A sequence of ``(compound, laps)`` stints and its total time, including pit stops."""

    total_time: float
    stints: list[tuple[str, int]]

    @property
    def text(self) -> str:
        """The plan formatted as a string, e.g. ``SOFT:18>HARD:34``."""
        return ">".join(f"{compound}:{laps}" for compound, laps in self.stints)

    @property
    def stops(self) -> int:
        """The number of pit stops."""
        return len(self.stints) - 1

    @property
    def longest_stint(self) -> int:
        """The length of the longest stint, in laps."""
        return max(laps for _, laps in self.stints)


def _find_best_compounds(
    lines: Sequence[WearLine], laps: int
) -> tuple[np.ndarray, list[str]]:
    """Return the minimum time and fastest compound for each stint length on new tires."""
    max_length = min(laps, max(line.max_tire_life for line in lines))
    times = np.array([line.run_times(max_length) for line in lines])
    return times.min(axis=0), [lines[i].tire_compound for i in times.argmin(axis=0)]


class _NewTirePlanTable:
    """DP table of the fastest plan for each distance up to ``laps``, with a stop before each stint."""

    def __init__(self, lines: Sequence[WearLine], laps: int, pit_loss: float) -> None:
        stint_times, self._compound = _find_best_compounds(lines, laps)
        self.time = np.zeros(laps + 1)
        self._last_stint = [0] * (laps + 1)
        for distance in range(1, laps + 1):
            max_length = min(distance, len(stint_times) - 1)
            candidate_times = (
                self.time[distance - max_length : distance]
                + stint_times[max_length:0:-1]
            )
            best_index = int(candidate_times.argmin())
            self.time[distance] = candidate_times[best_index] + pit_loss
            self._last_stint[distance] = max_length - best_index

    def stints(self, distance: int) -> list[tuple[str, int]]:
        """Backtrack through the table to recover the fastest stint sequence for ``distance``."""
        stints = []
        while distance:
            length = self._last_stint[distance]
            stints.append((self._compound[length], length))
            distance -= length
        return stints[::-1]


def find_fastest_plan(lines: Sequence[WearLine], laps: int, pit_loss: float) -> Plan:
    """Return the fastest plan for a full race, with no limit on the number of stops."""
    plan_table = _NewTirePlanTable(lines, laps, pit_loss)
    return Plan(float(plan_table.time[laps] - pit_loss), plan_table.stints(laps))


def find_fastest_remaining_plans(
    lines: Sequence[WearLine],
    pit_loss: float,
    car_states: Sequence[tuple[int, str, int]],
) -> Iterator[Plan]:
    """Yield the fastest plan for each ``(remaining laps, compound, tire age)`` car state.

    All cars share one DP table. A plan's first stint is the remainder of the current stint. It has
    0 laps if the car should pit immediately, which is forced if its compound is not in ``lines``.
    """
    plan_table = _NewTirePlanTable(
        lines, max(laps for laps, _, _ in car_states), pit_loss
    )
    for laps, compound, age in car_states:
        zero_life_line = WearLine(compound, 0.0, 0.0, 0)
        current_line = next(
            (line for line in lines if line.tire_compound == compound), zero_life_line
        )
        candidate_times = current_line.run_times(laps, age) + plan_table.time[laps::-1]
        stint_laps = int(candidate_times.argmin())
        yield Plan(
            float(candidate_times[stint_laps]),
            [(compound, stint_laps), *plan_table.stints(laps - stint_laps)],
        )


def find_pareto_plans(
    lines: Sequence[WearLine], laps: int, pit_loss: float, max_stops: int, margin: float
) -> Iterator[Plan]:
    """Yield the Pareto-optimal plans by total time, stop count and longest stint.

    Each is more than ``margin`` faster than all alternatives with no more stops and no longer
    stint. Stint lengths are added in ascending order, so the best plan that uses the current
    length is also the best plan whose longest stint is exactly that length.
    """
    stint_times, best_compounds = _find_best_compounds(lines, laps)
    # DP tables indexed by [stint count, distance]: minimum driving time and last stint length.
    min_times = np.full((max_stops + 2, laps + 1), np.inf)
    min_times[0, 0] = 0.0
    last_stint = np.zeros(min_times.shape, dtype=int)
    # best_totals[n] is the minimum total time found so far with at most n stints.
    best_totals = [np.inf] * (max_stops + 2)
    for length in range(1, len(stint_times)):
        for n_stints in range(1, max_stops + 2):
            candidate_times = min_times[n_stints - 1, :-length] + stint_times[length]
            last_stint[n_stints, length:][
                candidate_times < min_times[n_stints, length:]
            ] = length
            np.minimum(
                min_times[n_stints, length:],
                candidate_times,
                out=min_times[n_stints, length:],
            )

            total_time = float(candidate_times[-1]) + (n_stints - 1) * pit_loss
            prev_best = min(best_totals[n_stints], best_totals[n_stints - 1])
            best_totals[n_stints] = min(prev_best, total_time)
            if total_time < prev_best - margin:
                lengths = [length]
                for remaining_stints in range(n_stints - 1, 0, -1):
                    lengths.append(
                        int(last_stint[remaining_stints, laps - sum(lengths)])
                    )
                yield Plan(
                    total_time, [(best_compounds[n], n) for n in reversed(lengths)]
                )
