"""Staging models for the ledger: master data, documents, line items, budgets and statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    DerivedField,
    Fields,
    amount,
    boolean,
    day,
    describe,
    integer,
    number,
    rate,
    parse_payload,
    parse_variant,
    alias_field,
    text,
    time,
)
from tallyhouse.functions.keys import address_key
from tallyhouse.functions.numbers import or_zero
from tallyhouse.models import Model, model
from tallyhouse.operators.versions import get_latest_snapshot, get_latest_load_times
from tallyhouse.staging.records import (
    LOADED_AT_FIELD,
    child_model,
    filter_by_entity,
    record_id,
    record_model,
)

# Line types that have their own amount, as opposed to subtotal, discount and note lines.
SALES_LINE_TYPES = ("SalesItemLineDetail",)
EXPENSE_LINE_TYPES = ("AccountBasedExpenseLineDetail", "ItemBasedExpenseLineDetail")


def _ref_fields(prefix: str, path: str, description: str) -> Fields:
    return (
        text(f"{prefix}_id", f"{path}.value", f"Id of {description}."),
        text(f"{prefix}_name", f"{path}.name", f"Name of {description}."),
    )


_TIMESTAMP_FIELDS = (
    time(
        "created_at",
        "MetaData.CreateTime",
        "When the record was created in the ledger.",
    ),
    time(
        "modified_at",
        "MetaData.LastUpdatedTime",
        "When the record last changed in the ledger.",
    ),
)
_IS_ACTIVE_FIELD = boolean("is_active", "Active", "Whether it is still in use.")
_PARTY_FIELDS = (
    text("display_name", "DisplayName", "Name shown on documents."),
    text("company_name", "CompanyName", "Company name."),
    text("email", "PrimaryEmailAddr.Address", "Email, lower-cased.", F.lower),
    text("phone", "PrimaryPhone.FreeFormNumber", "Phone, as typed."),
    number("balance", "Balance", "Open balance."),
    _IS_ACTIVE_FIELD,
)
_CUSTOMER_REF_FIELDS = _ref_fields("customer", "CustomerRef", "the customer")
_VENDOR_REF_FIELDS = _ref_fields("vendor", "VendorRef", "the vendor")
_DOC_NUMBER_FIELD = text("doc_number", "DocNumber", "Number printed on the document.")
_TXN_DATE_FIELD = day("txn_date", "TxnDate", "Date of the document.")
_TOTAL_AMOUNT_FIELD = number(
    "total_amount", "TotalAmt", "Total of the document; 0 if it was voided."
)
_PRIVATE_NOTE_FIELD = text(
    "private_note", "PrivateNote", "The bookkeeper's note, which isn't printed."
)
_DUE_FIELDS = (
    day("due_date", "DueDate", "When payment is due."),
    number("balance", "Balance", "Amount still unpaid."),
)

accounts = record_model(
    "ledger",
    "account",
    "The chart of accounts, one row per account.",
    (
        record_id("account_id", "The account's id in the ledger."),
        text("account_name", "Name", "Name of the account."),
        text("account_type", "AccountType", "Type, such as Bank or Expense."),
        text("account_sub_type", "AccountSubType", "Finer type."),
        text(
            "classification",
            "Classification",
            "Asset, Liability, Equity, Revenue or Expense.",
        ),
        number("current_balance", "CurrentBalance", "Balance when it was last pulled."),
        _IS_ACTIVE_FIELD,
        *_TIMESTAMP_FIELDS,
    ),
)

customers = record_model(
    "ledger",
    "customer",
    "One row per ledger customer, inactive ones included.",
    (
        record_id("customer_id", "The customer's id in the ledger."),
        *_PARTY_FIELDS,
        text("street", "BillAddr.Line1", "Street line of the billing address."),
        text("city", "BillAddr.City", "City of the billing address."),
        text("zip", "BillAddr.PostalCode", "ZIP of the billing address, as typed."),
        DerivedField(
            "address_key",
            lambda: address_key("street", "zip"),
            "house|street|zip match key.",
        ),
        *_TIMESTAMP_FIELDS,
    ),
)

vendors = record_model(
    "ledger",
    "vendor",
    "One row per supplier in the ledger.",
    (
        record_id("vendor_id", "The vendor's id in the ledger."),
        *_PARTY_FIELDS,
        *_TIMESTAMP_FIELDS,
    ),
)

products = record_model(
    "ledger",
    "item",
    "One row per product or service, with the accounts that its sales and costs post to.",
    (
        record_id("item_id", "The item's id in the ledger."),
        text("item_name", "Name", "Name of the item."),
        text("item_type", "Type", "Type, such as Service or Inventory."),
        number("unit_price", "UnitPrice", "List price."),
        number("purchase_cost", "PurchaseCost", "Usual cost."),
        _IS_ACTIVE_FIELD,
        *_ref_fields(
            "income_account", "IncomeAccountRef", "the account that its sales post to"
        ),
        *_ref_fields(
            "expense_account", "ExpenseAccountRef", "the account that its costs post to"
        ),
        *_TIMESTAMP_FIELDS,
    ),
)

invoices = record_model(
    "ledger",
    "invoice",
    "One row per invoice to a customer.",
    (
        record_id("document_id", "The invoice's id in the ledger."),
        _DOC_NUMBER_FIELD,
        _TXN_DATE_FIELD,
        *_CUSTOMER_REF_FIELDS,
        _TOTAL_AMOUNT_FIELD,
        _PRIVATE_NOTE_FIELD,
        *_DUE_FIELDS,
        DerivedField(
            "is_paid",
            lambda: or_zero("balance") == 0,
            "Whether nothing is left to pay.",
        ),
        text("currency", "CurrencyRef.value", "Currency code."),
        *_TIMESTAMP_FIELDS,
    ),
)

bills = record_model(
    "ledger",
    "bill",
    "One row per bill from a supplier.",
    (
        record_id("document_id", "The bill's id in the ledger."),
        _DOC_NUMBER_FIELD,
        _TXN_DATE_FIELD,
        *_VENDOR_REF_FIELDS,
        _TOTAL_AMOUNT_FIELD,
        _PRIVATE_NOTE_FIELD,
        *_DUE_FIELDS,
        *_TIMESTAMP_FIELDS,
    ),
)

payments = record_model(
    "ledger",
    "payment",
    "One row per payment received from a customer.",
    (
        record_id("document_id", "The payment's id in the ledger."),
        text("doc_number", "PaymentRefNum", "Check or transaction number."),
        _TXN_DATE_FIELD,
        *_CUSTOMER_REF_FIELDS,
        _TOTAL_AMOUNT_FIELD,
        _PRIVATE_NOTE_FIELD,
        number(
            "unapplied_amount", "UnappliedAmt", "Amount not yet applied to an invoice."
        ),
        *_TIMESTAMP_FIELDS,
    ),
)

estimates = record_model(
    "ledger",
    "estimate",
    "One row per estimate sent to a customer.",
    (
        record_id("document_id", "The estimate's id in the ledger."),
        _DOC_NUMBER_FIELD,
        _TXN_DATE_FIELD,
        *_CUSTOMER_REF_FIELDS,
        _TOTAL_AMOUNT_FIELD,
        _PRIVATE_NOTE_FIELD,
        text(
            "status",
            "TxnStatus",
            "Whether it is pending, accepted, closed or rejected.",
        ),
        day("expiration_date", "ExpirationDate", "When the offer lapses."),
        *_TIMESTAMP_FIELDS,
    ),
)

purchase_orders = record_model(
    "ledger",
    "purchaseorder",
    "One row per purchase order in the ledger.",
    (
        record_id("document_id", "The order's id in the ledger."),
        _DOC_NUMBER_FIELD,
        _TXN_DATE_FIELD,
        *_VENDOR_REF_FIELDS,
        _TOTAL_AMOUNT_FIELD,
        _PRIVATE_NOTE_FIELD,
        text("status", "POStatus", "Whether it is open or closed."),
        *_TIMESTAMP_FIELDS,
    ),
)

_LINE_FIELDS = (
    alias_field(
        "line_no", "_index", "Position among all lines of the document, from 0."
    ),
    text("_own_id", "Id"),
    DerivedField(
        "line_id",
        lambda: F.expr("concat(document_id, '-', coalesce(_own_id, string(line_no)))"),
        "Document id and the line's own id, else its position. It needn't be unique.",
    ),
    text("detail_type", "DetailType", "Kind of line."),
    amount("amount", "Amount", "Amount of the line."),
    text("description", "Description", "Text of the line."),
)
_LINE_DETAIL_FIELDS = (
    *_ref_fields("account", "AccountRef", "the account that the line posts to"),
    *_ref_fields("item", "ItemRef", "the item on the line"),
    rate("quantity", "Qty", "Units."),
    rate("unit_price", "UnitPrice", "Price per unit."),
    day("service_date", "ServiceDate", "When the work was done."),
    *_ref_fields(
        "job_customer", "CustomerRef", "the customer whose job bears the cost"
    ),
    text("billable_status", "BillableStatus", "Whether the cost is to be billed on."),
)


def _build_line_model(
    entity: str, description: str, line_types: tuple[str, ...], party_fields: Fields
) -> Model:
    def parse_line_details(lines: DataFrame) -> DataFrame:
        detail_exprs = (
            F.when(
                F.col("detail_type") == line_type,
                F.try_variant_get("_item", f"$.{line_type}", "variant"),
            )
            for line_type in line_types
        )
        filtered_lines = lines.filter(F.col("detail_type").isin(*line_types))
        return parse_variant(
            filtered_lines.withColumn("_detail", F.coalesce(*detail_exprs)),
            "_detail",
            _LINE_DETAIL_FIELDS,
        )

    return child_model(
        f"{entity}_lines",
        description,
        source="ledger",
        entity=entity,
        parent=(
            record_id("document_id", f"The {entity} it is on."),
            _DOC_NUMBER_FIELD,
            _TXN_DATE_FIELD,
            *party_fields,
        ),
        list_path="Line",
        child=_LINE_FIELDS,
        then=parse_line_details,
        added=_LINE_DETAIL_FIELDS,
        dated_by="txn_date",
    )


invoice_lines = _build_line_model(
    "invoice",
    "One row per sales line of an invoice.",
    SALES_LINE_TYPES,
    _CUSTOMER_REF_FIELDS,
)
bill_lines = _build_line_model(
    "bill",
    "One row per expense line of a bill.",
    EXPENSE_LINE_TYPES,
    _VENDOR_REF_FIELDS,
)
purchase_lines = _build_line_model(
    "purchase",
    "One row per expense line of a card, check or cash purchase.",
    EXPENSE_LINE_TYPES,
    (
        text("payment_type", "PaymentType", "Card, check or cash."),
        *_ref_fields("paid_from_account", "AccountRef", "the account that paid"),
        *_ref_fields("payee", "EntityRef", "the payee"),
        text(
            "payee_type",
            "EntityRef.type",
            "Whether the payee is a vendor, customer or employee.",
        ),
    ),
)

budget_lines = child_model(
    "budget_lines",
    "One row per budget, account and month.",
    source="ledger",
    entity="budgets",
    parent=(
        record_id("budget_id", "The budget's id in the ledger."),
        text("budget_name", "Name", "Name of the budget."),
        text("budget_type", "BudgetType", "The statement that it budgets."),
        _IS_ACTIVE_FIELD,
    ),
    list_path="BudgetDetail",
    child=(
        *_ref_fields("account", "AccountRef", "the budgeted account"),
        day("month", "BudgetDate", "The budgeted month."),
        number("amount", "Amount", "The budgeted amount."),
    ),
)

_REPORT_FIELD = text("report", "report", "ProfitAndLoss, BalanceSheet or CashFlow.")
_REPORT_LINE_FIELDS = (
    text("basis", "basis", "Accrual or cash."),
    day("month", "period_start", "First day of the column's period."),
    day("period_end", "period_end", "Last day of the column's period."),
    integer("row_seq", "row_seq", "Position of the line in the statement."),
    integer("depth", "depth", "Number of sections around the line."),
    text(
        "section_path",
        "section_path",
        "Those sections, outermost first, joined by ' > '.",
    ),
    text(
        "report_group",
        "group",
        "The statement's own name for the section, such as Income.",
    ),
    text("label", "label", "Text of the line."),
    text("account_id", "account_id", "The account on an account line."),
    text(
        "line_type", "line_type", "account or total. Adding both together counts twice."
    ),
    amount("amount", "amount", "Amount; null where the statement is blank."),
    alias_field("run_id", "_run_id", "The run that pulled the statement."),
    LOADED_AT_FIELD,
)


def _read_report_lines(landed: DataFrame) -> DataFrame:
    return parse_payload(filter_by_entity(landed, "report_lines"), [_REPORT_FIELD])


@model("raw_ledger", reused=True)
def newest_report_loads(landed: DataFrame) -> DataFrame:
    """The latest load timestamp of each financial statement."""
    return get_latest_load_times(_read_report_lines(landed), "report")


@model(
    "raw_ledger",
    newest_report_loads,
    columns=describe([_REPORT_FIELD], _REPORT_LINE_FIELDS),
    reused=True,
)
def report_lines(landed: DataFrame, newest: DataFrame) -> DataFrame:
    """One row per line and month in the latest full snapshot of each financial statement."""
    latest_snapshot = get_latest_snapshot(_read_report_lines(landed), "report", newest)
    # A single load spans only a few files, so rebalance partitions before parsing the full payload.
    return parse_payload(latest_snapshot.hint("rebalance"), _REPORT_LINE_FIELDS)
