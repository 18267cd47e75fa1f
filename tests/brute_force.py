"""Brute-force reference implementation of the measures, per cell, over denormalized fact rows."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

STORE_COLUMNS = ("store_code", "store_name", "account_name", "state", "city", "pincode")
PRODUCT_COLUMNS = ("product_code", "product_name", "category", "clean_therapy_area")
MONTH_COLUMNS = ("month_date", "month_name", "year_number")


def _sum_or_none(rows: list[dict], amount: str = "stock_cost_value") -> Decimal | None:
    values = [row[amount] for row in rows if row[amount] is not None]
    return sum(values) if values else None


def _safe_divide(numerator, denominator) -> float | None:
    return (
        float(numerator) / float(denominator)
        if denominator and numerator is not None
        else None
    )


def _shift_months(cell: dict, offset: int) -> dict:
    """Return the cell with its month columns shifted by ``offset`` months."""
    year, month_index = divmod(
        cell["month_date"].year * 12 + cell["month_date"].month - 1 + offset, 12
    )
    month = date(year, month_index + 1, 1)
    shifted = {"month_date": month, "month_name": f"{month:%B}", "year_number": year}
    return {name: shifted.get(name, member) for name, member in cell.items()}


class BruteForceEvaluator:
    """Computes the expected result of one request. A cell maps grouping columns to their values."""

    def __init__(self, facts: list[dict], by: list[str], slicers: dict[str, list]):
        self._facts = facts
        self._by = by
        self._slicers = slicers
        self._rows = defaultdict(list)
        for row in self._chosen(STORE_COLUMNS + PRODUCT_COLUMNS):
            self._rows[tuple(row[name] for name in by)].append(row)
        is_grouped_by_month = not {*by}.isdisjoint(MONTH_COLUMNS)
        self._months = {row["month_date"] for row in self._chosen(MONTH_COLUMNS)}
        self._months -= {None} if is_grouped_by_month else set()
        self._shown = {
            key: rows
            for key, all_rows in self._rows.items()
            if (rows := [row for row in all_rows if row["month_date"] in self._months])
        }
        self._values = {key: _sum_or_none(rows) for key, rows in self._shown.items()}
        self._stores = {row["store_code"]: row for row in self._chosen(STORE_COLUMNS)}

    def cells(self, lookback_months: int) -> set[tuple]:
        """Return the keys of cells with stock in their month or the prior ``lookback_months``."""
        if not lookback_months:
            return set(self._shown)
        stocked_cells = [dict(zip(self._by, key)) for key in self._rows]
        dated_cells = [cell for cell in stocked_cells if cell["month_date"]]
        shifted_cells = [
            _shift_months(cell, offset)
            for cell in dated_cells
            for offset in range(lookback_months + 1)
        ]
        return {
            tuple(cell.values())
            for cell in shifted_cells
            if cell["month_date"] in self._months
        }

    def measures(self, cell: dict) -> dict:
        """Compute every measure that is defined for the cell."""
        rows = self._shown.get(tuple(cell.values()), [])
        cost = _sum_or_none(rows)
        stores = {row["store_code"] for row in rows}
        stocked_stores = {row["store_code"] for row in rows if row["stock_qty"] > 0}
        eligible_stores = [
            store
            for store in self._stores.values()
            if all(store[name] == cell[name] for name in cell if name in STORE_COLUMNS)
        ]
        peer_values = self._values_beside(
            cell, {*cell} - {"product_code", "product_name"}
        )
        cumulative_value = sum(value for value in peer_values if value >= (cost or 0))
        base_measures = {
            "total_cost": cost,
            "total_mrp": _sum_or_none(rows, "stock_mrp_value"),
            "distinct_skus": len({row["product_code"] for row in rows}),
            "avg_value_per_store": _safe_divide(cost, len(stores)),
            "store_coverage_pct": _safe_divide(
                len(stocked_stores), len(eligible_stores)
            ),
            "rows_null_pincode": sum(row["pincode"] is None for row in rows),
            "rows_unmapped_category": sum(
                row["clean_therapy_area"] is None for row in rows
            ),
            "value_pct_of_total": _safe_divide(
                cost, sum(self._values_beside(cell, MONTH_COLUMNS))
            ),
            "rank_by_value": (
                1 + sum(value > (cost or 0) for value in peer_values) if rows else None
            ),
            "cumulative_value_pct": (
                _safe_divide(cumulative_value, sum(peer_values)) if rows else None
            ),
        }
        return (
            base_measures | self._looking_back(cell, rows)
            if "month_date" in cell
            else base_measures
        )

    def _looking_back(self, cell: dict, rows: list[dict]) -> dict:
        lagged_rows = [
            self._rows.get(tuple(_shift_months(cell, -n).values()), [])
            for n in (1, 2, 3)
        ]
        monthly_values = [
            value for value in map(_sum_or_none, lagged_rows) if value is not None
        ]
        prior_value = _sum_or_none(lagged_rows[0])
        is_qty_unchanged = (_sum_or_none(rows, "stock_qty") or 0) == _sum_or_none(
            lagged_rows[0], "stock_qty"
        )
        return {
            "mom_delta_pct": _safe_divide(
                (_sum_or_none(rows) or 0) - (prior_value or 0), prior_value
            ),
            "dead_stock_flag": (
                "Dead" if prior_value is not None and is_qty_unchanged else "Moving"
            ),
            "l3m_avg_value": _safe_divide(sum(monthly_values), len(monthly_values)),
        }

    def _chosen(self, columns: tuple[str, ...]) -> list[dict]:
        filter_columns = [name for name in self._slicers if name in columns]
        return [
            row
            for row in self._facts
            if all(row[n] in self._slicers[n] for n in filter_columns)
        ]

    def _values_beside(self, cell: dict, partition_columns) -> list[Decimal]:
        """Return the values of all cells that match ``cell`` on ``partition_columns``."""
        members = [
            (index, cell[name])
            for index, name in enumerate(cell)
            if name in partition_columns
        ]
        return [
            value or 0
            for key, value in self._values.items()
            if all(key[index] == member for index, member in members)
        ]
