"""Staging models for the project system: opportunities, quotes, projects, costs and billing.

The two API versions use different names for the same field, and a status may be either a string
or an object, so some fields list fallback JSON paths.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import leading_date, utc_date
from tallyhouse.functions.fields import (
    DerivedField,
    amount,
    field_sql,
    flag,
    integer,
    items,
    number,
    text,
    time,
)
from tallyhouse.functions.numbers import to_money, or_zero, percent, decimal_multiply
from tallyhouse.functions.text import is_true, evaluate_once, non_blank, non_empty
from tallyhouse.operators.versions import get_top_row_per_key
from tallyhouse.staging.records import child_model, record_id, record_model

_NAME_FIELD = text("name", "name", "Title in the project system.")
_CLIENT_NAME_FIELD = text(
    "client_name", "client.name | clientName", "Name of the client, as typed."
)
_TIMESTAMP_FIELDS = (
    time("created_at", "createdDate", "When it was created in the project system."),
    time("modified_at", "modifiedDate", "When it last changed in the project system."),
)
_STAGE_PATHS = "stage.name | stage | stageGroup.name | stageGroup"
_SYSTEM_STATE_PATHS = "systemState.name | systemState"

opportunities = record_model(
    "projects",
    "opportunities",
    "One row per sales opportunity in the project system.",
    (
        record_id("opportunity_id", "The opportunity's id."),
        _NAME_FIELD,
        _CLIENT_NAME_FIELD,
        text("status", "stage.name | stage", "Sales stage."),
        amount("price", "price | estimatedPrice | value", "Estimated price."),
        integer("probability", "probability", "Chance of winning, in percent."),
        text("owner_name", "owner.name | assignedTo.name", "The salesperson."),
        *_TIMESTAMP_FIELDS,
    ),
)

quoted_projects = record_model(
    "projects",
    "projects",
    "One row per project of the older API, which knows its price but not its cost.",
    (
        record_id("project_id", "The project's id."),
        _NAME_FIELD,
        _CLIENT_NAME_FIELD,
        text(
            "status", f"{_STAGE_PATHS} | {_SYSTEM_STATE_PATHS}", "Stage of the project."
        ),
        amount("price", "price | totalPrice | contractPrice", "Quoted price."),
        DerivedField(
            "cost",
            lambda: to_money(F.lit(None)),
            "Always null; proposals have the cost.",
        ),
        *_TIMESTAMP_FIELDS,
    ),
)

quotes = record_model(
    "projects",
    "quotes",
    "One row per quote.",
    (
        record_id("quote_id", "The quote's id."),
        text("number", "quoteNumber | number", "Number printed on the quote."),
        _NAME_FIELD,
        _CLIENT_NAME_FIELD,
        text(
            "status",
            f"state.name | state | {_SYSTEM_STATE_PATHS}",
            "State of the quote.",
        ),
        amount("price", "price | totalPrice | total", "Quoted price."),
        amount("cost", "cost | totalCost", "Estimated cost."),
        *_TIMESTAMP_FIELDS,
    ),
)

projects = record_model(
    "projects",
    "v2_projects",
    "One row per project of the newer API, archived ones included.",
    (
        record_id("project_id", "The project's id."),
        text("number", "number", "Number of the project."),
        _NAME_FIELD,
        text("client_name", "clientName", "Name of the client, as typed."),
        text("status", _STAGE_PATHS, "Stage of the project."),
        amount("price", "price", "Price in the project list."),
        flag("is_archived", "isArchived", "Whether it has been archived."),
        time("completed_at", "completedDate", "When it was completed."),
        text(
            "is_completed",
            "completedDate",
            "Whether it has a completion date at all, readable or not.",
            lambda raw_date: non_empty(raw_date).isNotNull(),
        ),
        *_TIMESTAMP_FIELDS,
    ),
)

proposals = record_model(
    "projects",
    "v2_project_proposals",
    "One row per project with a proposal: what the job was sold for and expected to cost.",
    (
        record_id("project_id", "The project that was sold."),
        text(
            "quote_number",
            "proposal_info.quoteNumber | proposal_info.dataTags.quoteNumber",
            "Number of the accepted quote, trimmed; salespeople type it into the CRM deal.",
            non_blank,
        ),
        text("quote_state", "proposal_info.quoteStateName", "State of that quote."),
        number("sold_price", "proposal.summary.price", "Price as sold."),
        number("sold_cost", "proposal.summary.cost", "Cost as sold."),
        DerivedField(
            "sold_margin", lambda: F.expr("sold_price - sold_cost"), "Price less cost."
        ),
        DerivedField(
            "sold_margin_pct",
            lambda: percent("sold_margin", "sold_price"),
            "Margin over price.",
        ),
        number(
            "sold_product_price",
            "proposal.summary.productPrice",
            "Price of the equipment.",
        ),
        number(
            "sold_product_cost",
            "proposal.summary.productCost",
            "Cost of the equipment.",
        ),
        number(
            "sold_labor_price", "proposal.summary.laborPrice", "Price of the labor."
        ),
        number("sold_labor_cost", "proposal.summary.laborCost", "Cost of the labor."),
        time(
            "project_modified_at",
            "project_modified_date",
            "The project's version when fetched.",
        ),
    ),
)

order_lines = child_model(
    "po_lines",
    "One row per product on a purchase order: the actual equipment cost of a project.",
    source="projects",
    entity="v2_purchase_orders",
    parent=(
        record_id("purchase_order_id", "The order's id."),
        text("order_number", "number", "Number of the order."),
        text("order_status", "status.name | status", "Status of the order."),
        time("ordered_at", "orderedDate", "When it was placed."),
        time("modified_at", "modifiedDate", "When the order last changed."),
    ),
    list_path="products",
    child=(
        DerivedField(
            "line_no", lambda: F.col("_index") + 1, "Position on the order, from 1."
        ),
        text(
            "project_id",
            "projectId",
            "The project it was bought for; null for stock.",
            non_empty,
        ),
        text("brand", "brand", "Brand of the product."),
        text("model", "model", "Model of the product."),
        number("quantity", "quantity", "Units ordered."),
        number("received_quantity", "receivedQuantity", "Units received."),
        number("unit_cost", "unitCost", "Cost per unit."),
        DerivedField(
            "line_cost",
            lambda: to_money(decimal_multiply("quantity", "unit_cost")),
            "Cost of the line.",
        ),
    ),
)


def _deduplicate_across_projects(rows: DataFrame, id_column: str) -> DataFrame:
    """Keep the most recently loaded row per id, dropping rows with a null id.

    An invoice or change order that was moved between projects is listed under both.
    """
    order_by = ["loaded_at", "project_id", -F.col("_index")]
    return get_top_row_per_key(rows.dropna(subset=[id_column]), [id_column], order_by)


def _payment_terms() -> Column:
    order_sql = field_sql("number", "t", "order")
    term_sql = field_sql("text", "t", "term")
    change_order_label_sql = (
        f"concat('Change order ', {field_sql('text', 't', 'changeOrderNumber')})"
    )
    sortable_terms = F.expr(f"""transform(_terms, (t, place) -> struct(
            {order_sql} IS NULL AS is_last, {order_sql} AS rank, place,
            coalesce({term_sql}, {change_order_label_sql}) AS label))""")
    labels = F.array_compact(F.sort_array(sortable_terms)["label"])
    return evaluate_once(
        labels, lambda arr: F.when(F.size(arr) > 0, F.array_join(arr, " + "))
    )


def _has_change_order() -> Column:
    change_order_id_sql = field_sql("text", "t", "changeOrderId")
    return is_true(F.expr(f"exists(_terms, t -> {change_order_id_sql} IS NOT NULL)"))


_PROJECT_FIELDS = (record_id("project_id", "The project it belongs to."),)

invoices = child_model(
    "project_invoices",
    "One row per invoice raised in the project system.",
    source="projects",
    entity="v2_project_billing",
    parent=_PROJECT_FIELDS,
    list_path="invoices",
    child=(
        text("invoice_id", "id", "The invoice's id."),
        text("invoice_number", "number", "Number printed on the invoice."),
        text("status", "status.name | status", "Status in the project system."),
        flag("is_archived", "archived", "Whether it has been archived."),
        items("_terms", "paymentPaymentTerms"),
        DerivedField(
            "payment_terms",
            _payment_terms,
            "The milestones that it bills, joined by ' + '.",
        ),
        DerivedField(
            "has_change_order", _has_change_order, "Whether it bills a change order."
        ),
        text("billing_date", "billingDate", "When it was to be billed.", leading_date),
        text("due_date", "dueDate", "When payment is due.", leading_date),
        time("shared_date", "sharedOn", "The day it was sent to the client.", utc_date),
        time("viewed_date", "viewedOn", "The day the client opened it.", utc_date),
        text("paid_date", "paidDate", "When it was marked paid.", leading_date),
        amount("amount", "totalAmount", "Amount invoiced."),
        amount("tax_amount", "tax", "Tax in that amount."),
        number("paid_amount", "paidAmount", "Amount marked paid; 0 if none.", or_zero),
        amount("refund_amount", "refundAmount", "Amount refunded; 0 if none.", or_zero),
        DerivedField(
            "open_balance",
            lambda: to_money(F.expr("amount - paid_amount")),
            "Amount less payments. A refund doesn't reopen an invoice.",
        ),
    ),
    then=partial(_deduplicate_across_projects, id_column="invoice_id"),
)

change_orders = child_model(
    "project_change_orders",
    "One row per change order on a project.",
    source="projects",
    entity="v2_project_billing",
    parent=_PROJECT_FIELDS,
    list_path="change_orders",
    child=(
        text("change_order_id", "id", "The change order's id."),
        integer("change_order_number", "number", "Its number within the project."),
        _NAME_FIELD,
        text("status", "state.name | state", "State of the change order."),
        text("change_order_type", "type", "Kind of change."),
        amount("amount", "price", "Change in price; negative if work was removed."),
        *_TIMESTAMP_FIELDS,
    ),
    then=partial(_deduplicate_across_projects, id_column="change_order_id"),
)
