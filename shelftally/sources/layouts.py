"""Sheet layouts for each chain's stock report and the manually maintained lookup tables.

To support a new chain, add a :class:`SheetLayout`; no job needs to change.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, col, get, size, when

from shelftally.functions.amounts import to_number
from shelftally.functions.codes import remove_dot_zero, strip_float_suffix
from shelftally.functions.text import clean_text, trim_to_null

UNASSIGNED = "UNASSIGNED"


@dataclass(frozen=True)
class Field:
    """The source header and cleaning function for one output column.

    An ``optional`` field may be missing from a sheet, in which case ``alternative`` is the
    fallback header. ``occurrence`` (1-based) selects among duplicate headers.
    """

    heading: str
    clean: Callable[[Column], Column] = clean_text
    default: str | None = None
    occurrence: int = 1
    optional: bool = False
    alternative: str | None = None

    def positional_cell(self) -> Column:
        """Return the raw value from the ``cells`` array, by its position in ``sheet_header``."""
        return self._first_present(self._cell_under)

    def named_cell(self) -> Column:
        """Return the raw value from the column named after the lowercased header."""
        return self._first_present(lambda heading: col(heading.lower()))

    def _first_present(self, get_cell: Callable[[str], Column]) -> Column:
        if not self.optional:
            return get_cell(self.heading)
        cell = when(
            array_contains("sheet_header", self.heading), get_cell(self.heading)
        )
        if self.alternative:
            has_alternative = array_contains("sheet_header", self.alternative)
            cell = cell.when(has_alternative, get_cell(self.alternative))
        return cell

    def _cell_under(self, heading: str) -> Column:
        position = array_position("sheet_header", heading)
        for _ in range(self.occurrence - 1):
            remaining = F.slice(
                "sheet_header", (position + 1).cast("int"), size("sheet_header")
            )
            offset = array_position(remaining, heading)
            position = when(offset > 0, position + offset)
        return get("cells", (position - 1).cast("int"))


@dataclass(frozen=True)
class SheetLayout:
    """The column mapping for one sheet type. For stock sheets, ``kind`` is the chain's account name.

    If ``sheet_name`` is not set, the workbook's first sheet is read.
    """

    kind: str
    fields: Mapping[str, Field]
    sheet_name: str | None = None
    trim_sheet_name: bool = False
    trim_headings: bool = False

    @property
    def required_headings(self) -> list[str]:
        """The sorted headers that a sheet must contain to pass validation."""
        return sorted(
            {field.heading for field in self.fields.values() if not field.optional}
        )

    @property
    def needs_geography(self) -> bool:
        """Whether the sheet lacks store locations and therefore needs a geography lookup."""
        return "state" not in self.fields


CHAIN_A = SheetLayout(
    "CHAIN_A",
    {
        "store_code": Field("c_br_code", remove_dot_zero),
        "store_name": Field("c_name"),
        "state": Field("State", default="WEST BENGAL"),
        "city": Field("City", default=UNASSIGNED),
        "product_code": Field("c_item_code", trim_to_null),
        "product_name": Field("c_name", occurrence=2),
        "category": Field("item_category_class_name", default="PHARMA"),
        "manufacturer_name": Field("c_mfac_name", default=UNASSIGNED),
        "stock_qty": Field("n_bal_qty", to_number),
        "stock_cost_value": Field("n_pur_amt", to_number),
        "stock_mrp_value": Field("n_mrp_amt", to_number),
    },
    sheet_name="Sheet1",
)

CHAIN_B = SheetLayout(
    "CHAIN_B",
    {
        "store_code": Field("StoreId", trim_to_null),
        "store_name": Field("StoreName"),
        "pincode": Field("Pincode", strip_float_suffix),
        "state": Field("State", default="TELANGANA"),
        "city": Field("City", default="HYDERABAD"),
        "product_code": Field("ProductId", trim_to_null),
        "product_name": Field("ProductName"),
        "category": Field("AuditForm", default="MEDICINES"),
        "manufacturer_name": Field("ManufacturerName", default=UNASSIGNED),
        "stock_qty": Field("AvailableQty", to_number),
        "stock_cost_value": Field("Cost_Value_E_Tax", to_number),
        "stock_mrp_value": Field("MRP_Value", to_number),
    },
    sheet_name="Store_SOH",
    trim_sheet_name=True,
)

CHAIN_C = SheetLayout(
    "CHAIN_C",
    {
        "store_code": Field("brcode", remove_dot_zero),
        "store_name": Field("brname"),
        "product_code": Field("i_code", remove_dot_zero),
        "product_name": Field("i_name"),
        "category": Field(
            "Category", default="GENERAL", optional=True, alternative="Cat_Class_Name"
        ),
        "manufacturer_name": Field(
            "Manufacturer_Name",
            default=UNASSIGNED,
            optional=True,
            alternative="MFG_GR_name",
        ),
        "stock_qty": Field("StkQty", to_number),
        "stock_cost_value": Field("StkValue", to_number),
    },
)

STORE_MAP_LAYOUT = SheetLayout(
    "STORE_MAP",
    {
        "chain_name": Field("Chain name"),
        "branch": Field("branch"),
        "br_name": Field("BR_Name"),
        "pincode": Field("PinCode"),
    },
    trim_headings=True,
)

CATEGORY_MAP_LAYOUT = SheetLayout(
    "CATEGORY_MAP",
    {"category": Field("Category"), "clean_therapy_area": Field("Clean_Therapy_Area")},
    trim_headings=True,
)

# Each chain's layout, keyed by input table name.
FEED_LAYOUTS = {"feed_a": CHAIN_A, "feed_b": CHAIN_B, "feed_c": CHAIN_C}
# The workbook layouts expected in a monthly file drop.
DROP_LAYOUTS = (*FEED_LAYOUTS.values(), STORE_MAP_LAYOUT)
