"""Parse the station's recurring charges report: a header per customer, then a row per service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    cell_after,
    parse_cell_number,
    cells_after,
    find_first_match,
    filter_matching,
    find_position,
)
from tallyhouse.functions.dates import SHORT_DATE_PATTERN
from tallyhouse.functions.numbers import RATE
from tallyhouse.functions.text import regexp_extract_or_null, or_empty
from tallyhouse.operators.documents import DocumentWindows
from tallyhouse.sources.files import in_folder
from tallyhouse.sources.pdf import RECURRING_FOLDER, visual_rows

# Label that identifies a header row, and regex patterns for the extracted cells.
CUSTOMER_LABEL = "Customer No.:"
NUMBER_AND_NAME_PATTERN = r"^(\S+) {2,}(.+)"
FREQUENCY_PATTERN = r"^\d+[A-Z]$"
AMOUNT_PATTERN = r"^-?\d[\d,]*\.\d+$"
ACCOUNT = r"^A\d+ +\d+$"


def extract_recurring_charges(text_runs: DataFrame) -> DataFrame:
    """Return one row per service, with its customer header forward-filled, even across pages.

    The report shows monthly amounts regardless of billing frequency, so they are used as is.
    """
    report_window = DocumentWindows("file_id", order="row_no")
    is_header = F.array_contains("cells", CUSTOMER_LABEL)
    # A value that overflows its field is rendered at the far left of the row instead.
    cell_after_label = cell_after("cells", "Pmt Mthd:")
    payment_method = F.when(
        cell_after_label.endswith(":"), F.get("cells", 0)
    ).otherwise(or_empty(cell_after_label))
    single_cell = F.when((F.size("cells") == 1) & ~is_header, F.get("cells", 0))
    rows = visual_rows(text_runs.filter(in_folder(RECURRING_FOLDER))).withColumns(
        {
            "customer": F.when(
                is_header, find_first_match("cells", NUMBER_AND_NAME_PATTERN)
            ),
            "method": payment_method,
            "wrapped": report_window.next(single_cell),
            "dates": filter_matching("cells", f"^{SHORT_DATE_PATTERN}$"),
            "frequency": find_first_match("cells", FREQUENCY_PATTERN),
        }
    )

    is_method_wrapped = F.col("method").endswith("-")
    customer_name = regexp_extract_or_null("customer", NUMBER_AND_NAME_PATTERN, 2)
    header = F.struct(
        or_empty(regexp_extract_or_null("customer", NUMBER_AND_NAME_PATTERN)).alias(
            "customer_no"
        ),
        F.concat_ws(
            " ", customer_name, F.when(~is_method_wrapped, F.col("wrapped"))
        ).alias("subscriber"),
        F.concat_ws("", "method", F.when(is_method_wrapped, F.col("wrapped"))).alias(
            "payment_method"
        ),
        cell_after("cells", "Monitoring No.:").alias("monitoring_no"),
        parse_cell_number(find_first_match("cells", AMOUNT_PATTERN), RATE).alias(
            "bill_price"
        ),
    )
    amount = find_first_match(
        cells_after("cells", find_position("cells", F.col("frequency"))), AMOUNT_PATTERN
    )
    account_no = F.regexp_replace(find_first_match("cells", ACCOUNT), " +", "-")
    return (
        rows.withColumns(
            {"header": report_window.carry(header, is_header), "amount": amount}
        )
        .filter(
            F.isnotnull("header")
            & ~is_header
            & (F.size("dates") >= 3)
            & F.isnotnull("amount")
        )
        .select(
            "file_id",
            "row_no",
            "header.*",
            F.get("cells", 0).alias("resource"),
            F.get("cells", 1).alias("description"),
            F.get("dates", 0).alias("activated"),
            F.get("dates", 1).alias("next_invoice"),
            "frequency",
            parse_cell_number("amount", RATE).alias("monthly_amount"),
            or_empty(account_no).alias("account_no"),
        )
    )
