"""Running totals of monetary amounts over ordered groups, bit-identical under any chunking or partitioning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelcast.functions.amounts import Bands, magnitude_band_mask
from panelcast.operators.ordered import OrderedGroups


class Ladders(OrderedGroups):
    """Ordered groups with reproducible totals as each row in turn is raised from a low amount to a high amount.

    Every amount must be zero or a value from the ``amounts`` columns of ``df``. Their magnitude bands are collected
    in the same pass that estimates the group sizes.
    """

    def __init__(
        self, df: DataFrame, by: str, order: Sequence[str], amounts: Sequence[str]
    ):
        super().__init__(df, by, order, flags=magnitude_band_mask(*amounts))
        self._bands = Bands.from_bits(self.flags)

    def with_rungs(
        self,
        chunked_df: DataFrame,
        bounds_by_prefix: Mapping[str, tuple[str, str]],
        before: Mapping[str, str] | None = None,
        total: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add three prefixed group totals for each ``(low, high)`` column pair in ``bounds_by_prefix``.

        ``min_total`` sums the low amounts, ``from_total`` uses the high amount for all preceding rows, and
        ``to_total`` also uses it for the current row. A high amount may be infinite. ``before`` and ``total``
        request additional sums, as in :meth:`with_sums`.
        """
        before = dict(before or {})
        total = dict(total or {})
        band_exprs = []
        total_exprs = []
        output_cols = [*chunked_df.columns, *before, *total]
        for prefix, (low, high) in bounds_by_prefix.items():
            band_names = [f"_{prefix}{i}" for i in range(len(self._bands.numbers) + 1)]
            for name, low_part, high_part in zip(
                band_names, self._bands.split(low), self._bands.split(high)
            ):
                band_exprs += [
                    f"{low_part} AS {name}_low",
                    f"{high_part} AS {name}_high",
                ]
                total[f"{name}_floor"], before[f"{name}_raised"] = (
                    f"{name}_low",
                    f"{name}_high - {name}_low",
                )
            is_unbounded = f"{high} = double('inf')"
            before[f"_{prefix}n_open"] = f"int({is_unbounded})"
            min_total, from_total, to_total = (
                self._bands.join([template.format(name) for name in band_names])
                for template in (
                    "{0}_floor",
                    "{0}_floor + {0}_raised",
                    "{0}_floor + {0}_raised + {0}_high - {0}_low",
                )
            )
            total_exprs += [
                f"{min_total} AS {prefix}min_total",
                f"if(_{prefix}n_open > 0, double('inf'), {from_total}) AS {prefix}from_total",
                f"if(_{prefix}n_open > 0 OR {is_unbounded}, double('inf'), {to_total}) AS {prefix}to_total",
            ]
        return self.with_sums(
            chunked_df.selectExpr("*", *band_exprs), before, total
        ).selectExpr(*output_cols, *total_exprs)
