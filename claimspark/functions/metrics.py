"""Binary classification metrics computed from a confusion matrix."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from claimspark.functions.numbers import safe_divide

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


@dataclass(frozen=True)
class Confusion:
    """Binary confusion matrix. Each metric is 0 when its denominator is zero."""

    tp: Column
    fp: Column
    fn: Column
    tn: Column

    @classmethod
    def counting(cls, label_col: str, prediction_col: str) -> "Confusion":
        """Build count aggregates from 0/1 label and prediction columns, for use inside ``agg``."""
        cell_code = col(label_col) * 2 + col(prediction_col)
        tn, fp, fn, tp = (count_if(cell_code == code) for code in range(4))
        return cls(tp, fp, fn, tn)

    @classmethod
    def counted(cls) -> "Confusion":
        """Build a confusion matrix from the tp, fp, fn and tn columns of an aggregated DataFrame."""
        return cls(*map(col, CONFUSION_CELLS))

    def named(self, *metric_names: str) -> list[Column]:
        """Return the requested counts and metrics, each aliased to its name."""
        return [getattr(self, name).alias(name) for name in metric_names]

    def swapped(self) -> "Confusion":
        """Return the confusion matrix with the positive and negative classes swapped."""
        return Confusion(tp=self.tn, fp=self.fn, fn=self.fp, tn=self.tp)

    @property
    def positives(self) -> Column:
        return self.tp + self.fn

    @property
    def negatives(self) -> Column:
        return self.tn + self.fp

    @property
    def total(self) -> Column:
        return self.positives + self.negatives

    @property
    def accuracy(self) -> Column:
        return safe_divide(self.tp + self.tn, self.total)

    @property
    def precision(self) -> Column:
        return safe_divide(self.tp, self.tp + self.fp)

    @property
    def recall(self) -> Column:
        return safe_divide(self.tp, self.positives)

    @property
    def f1(self) -> Column:
        return safe_divide(2 * self.tp, 2 * self.tp + self.fp + self.fn)
