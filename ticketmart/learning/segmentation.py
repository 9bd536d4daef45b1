"""Cuts one monthly series into lasting levels. Tasks call this for each of many short series."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from ticketmart.analysis.series import divide_or_zero

# A level between two others must hold for this many months with data to count as lasting. The first
# and the last may go on beyond the data, so for them a few months and enough evidence will do.
MIN_MONTHS = 9
MIN_OPEN_MONTHS = 3
# The higher of two levels must be at least this many times the lower.
MIN_RATIO = 1.5
# The deviance that any shift must explain, in units of the series' own noise.
MIN_SCORE = 16


class RateModel:
    """Monthly counts and the exposure that they are a rate of, under a quasi-Poisson likelihood."""

    def __init__(self, counts: np.ndarray, exposure: np.ndarray):
        self.counts, self.exposure = counts, exposure
        self._totals = np.pad(np.cumsum([counts, exposure], axis=1), [(0, 0), (1, 0)])

    def level(self, span: slice | np.ndarray) -> float:
        """The count per unit of exposure."""
        return self.counts[span].sum() / (self.exposure[span].sum() or 1)

    def trimmed_levels(self, span: slice) -> np.ndarray:
        """The mean monthly rate without the highest third of the months, and without the lowest."""
        rates = np.sort(self.counts[span] / self.exposure[span])
        kept = len(rates) - len(rates) // 3
        return np.array([rates[:kept].mean(), rates[-kept:].mean()])

    def gain(self, starts, stops, first: int, end: int):
        """Twice the log-likelihood gained by giving ``starts:stops`` a rate of its own within ``first:end``."""

        def fit(counts, exposure):
            return counts * np.log(np.maximum(counts, 1) / np.maximum(exposure, 1e-9))

        part = self._totals[:, stops] - self._totals[:, starts]
        count, exposure = self._totals[:, end] - self._totals[:, first]
        return 2 * (
            fit(*part) + fit(count - part[0], exposure - part[1]) - fit(count, exposure)
        )

    def noise(self, *spans: slice) -> float:
        """Pearson's statistic per month around each span's level: about 1, unless counts come in bursts."""
        misfit, months = 0.0, 0
        for span in spans:
            expected = self.exposure[span] * self.level(span)
            misfit += divide_or_zero(
                (self.counts[span] - expected) ** 2, expected
            ).sum()
            months += max(np.count_nonzero(expected) - 1, 0)
        return max(1.0, misfit / max(1, months))


def find_change_points(
    tickets: np.ndarray,
    exposure: np.ndarray,
    months: np.ndarray | None = None,
    min_months: int = MIN_MONTHS,
    among: float = 10_000,
    factors: Sequence[tuple[np.ndarray, np.ndarray]] = (),
) -> dict[int, dict]:
    """The lasting shifts in one series' rate, by the position of the first month after each.

    ``months`` numbers the positions, which by default are consecutive. Circular binary segmentation
    (Olshen and others, 2004) proposes cuts. The least convincing one is then dropped and the others
    are moved to their best places, again and again, until every cut stands up between its two
    neighbours. The more series this one is searched ``among``, the further chance gets in one of them,
    so the evidence that is asked for grows with their logarithm. If the rate is the product of some
    independent ``factors``, each given as counts and exposure, their evidence is added up instead.
    """
    min_score = max(MIN_SCORE, 6 + 2 * math.log(among))
    months = np.arange(len(tickets)) if months is None else months
    # No cut can gain more than a rate for every single month would, which rules out most small series.
    expected = exposure * tickets.sum() / (exposure.sum() or 1)
    seen = tickets > 0
    if 2 * (tickets[seen] * np.log(tickets[seen] / expected[seen])).sum() < min_score:
        return {}

    rate = RateModel(tickets, exposure)
    series = _ChangePointSearch(
        rate, [RateModel(*factor) for factor in factors] or [rate], months, min_months
    )
    cuts = series.propose_cuts(0, len(tickets), min_score)
    while cuts:
        bounds = [0, *cuts, len(tickets)]
        for place in range(1, len(cuts) + 1):
            bounds[place] = series.best_cut(bounds[place - 1], bounds[place + 1])
        cuts, spans = bounds[1:-1], [slice(*ends) for ends in pairwise(bounds)]
        shifts = {
            cut: series.compare(*sides) for cut, sides in zip(cuts, pairwise(spans))
        }
        failing = [
            cut
            for cut, (lasting, shift) in shifts.items()
            if not lasting or shift["score"] < min_score
        ]
        if not failing:
            return {cut: shift for cut, (_, shift) in shifts.items()}
        cuts.remove(min(failing, key=lambda cut: shifts[cut][1]["score"]))
    return {}


class _ChangePointSearch:
    """The steps of the search, for one ``rate`` and the ``factors`` that give the evidence."""

    def __init__(
        self,
        rate: RateModel,
        factors: list[RateModel],
        months: np.ndarray,
        min_months: int,
    ):
        self.rate = rate
        self.factors = factors
        self.months = months
        self.min_months = min_months

    def propose_cuts(self, first: int, end: int, min_score: float) -> list[int]:
        """Cut out the span that differs most from the rest, then do the same within each piece."""
        inner = self._places(first, end)
        if not inner.size:
            return []
        starts, stops = np.meshgrid([first, *inner], inner)
        allowed = (starts == first) | (stops - starts >= self.min_months)
        starts, stops = starts[allowed], stops[allowed]
        gains = self.rate.gain(starts, stops, first, end)
        if gains.max() < min_score:
            return []
        cuts = []
        for start, stop in pairwise(
            sorted(
                {first, int(starts[gains.argmax()]), int(stops[gains.argmax()]), end}
            )
        ):
            cuts += [*self.propose_cuts(start, stop, min_score), stop]
        return cuts[:-1]

    def best_cut(self, first: int, end: int) -> int:
        """Where to cut a stretch once: the median of the places by likelihood, which errs less than the peak."""
        places = self._places(first, end)
        starts = np.full_like(places, first)
        peak = places[self.rate.gain(starts, places, first, end).argmax()]
        scores = self._scores(starts, places, slice(first, peak), slice(peak, end))
        belief = np.cumsum(np.exp((scores - scores.max()) / 2))
        return int(places[np.searchsorted(belief, belief[-1] / 2)])

    def compare(self, before: slice, after: slice) -> tuple[bool, dict]:
        """Whether the shift between two neighbouring spans is large and lasting, and its figures."""
        levels = self.rate.level(before), self.rate.level(after)

        # A blitz or an outage moves the mean of a span, but leaves most of its months as they were.
        low, high = (before, after) if levels[0] < levels[1] else (after, before)
        sustained = (
            self.rate.trimmed_levels(high)
            > MIN_RATIO**0.5 * self.rate.trimmed_levels(low)
        ).all()
        seasonal = self._recurs(before, *levels) or self._recurs(
            after, *reversed(levels)
        )
        return sustained and not seasonal and max(levels) >= MIN_RATIO * min(levels), {
            "months_before": before.stop - before.start,
            "months_after": after.stop - after.start,
            "monthly_before": levels[0],
            "monthly_after": levels[1],
            "score": float(self._scores(before.start, before.stop, before, after)),
        }

    def _places(self, first: int, end: int) -> np.ndarray:
        lead = self.min_months if first else MIN_OPEN_MONTHS
        trail = self.min_months if end < len(self.months) else MIN_OPEN_MONTHS
        return np.arange(first + lead, end - trail + 1)

    def _scores(self, starts, stops, before: slice, after: slice):
        """The evidence for cuts within two neighbouring spans, in units of the noise around their levels."""
        gains = (
            factor.gain(starts, stops, before.start, after.stop)
            for factor in self.factors
        )
        return sum(
            gain / factor.noise(before, after)
            for gain, factor in zip(gains, self.factors)
        )

    def _recurs(self, span: slice, own: float, other: float) -> bool:
        """Whether a short span is a season of the series' own: a year apart, it looks more like itself."""
        if span.stop - span.start >= 12:
            return False
        echo = np.isin(self.months, [self.months[span] - 12, self.months[span] + 12])
        return echo.any() and abs(self.rate.level(echo) - own) < abs(
            self.rate.level(echo) - other
        )
