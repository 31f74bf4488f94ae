"""The ``Demo`` model: bindings for a subscriber feed with its premises, and for a small order warehouse."""

from ontoloom.instances.bindings import Entity, Enumeration, Key, Relationship

NAME = "Demo"

SUBSCRIBER_TYPES = {
    "subscriber_key": "int64",
    "nickname": "string",
    "joined_on": "dateTime",
    "credit_limit": "double",
    "line_count": "int64",
    "paperless": "boolean",
}

SUBSCRIBER = Entity(
    "Subscriber",
    "subscribers",
    "subscriber_key",
    version_order=("updated_at", "change_id"),
    types=SUBSCRIBER_TYPES,
)
PREMISE = Entity("Premise", "premises", "premise_key", types={"premise_key": "string"})
LINE = Entity("Line", "lineitem", "l_orderkey")
ORDER = Entity("Order", "orders", "o_orderkey")
CUSTOMER = Entity("Customer", "customer", "c_custkey")
SUPPLIER = Entity("Supplier", "supplier", "s_suppkey")
PART = Entity("Part", "part", "p_partkey")
NATION = Entity("Nation", "nation", "n_nationkey")
REGION = Entity("Region", "region", "r_regionkey")
EVENT = Entity("Event", "events", "event_id")
DOCUMENT = Entity("Document", "documents", "doc_id")
LABEL = Entity("Label", "labels", "doc_id")

LIVES_AT = Relationship("LivesAt", SUBSCRIBER, "home_premise_key", PREMISE)
BILLED_AT = Relationship("BilledAt", SUBSCRIBER, "billing_premise_key", PREMISE)
HAS_PARENT = Relationship("HasParent", SUBSCRIBER, "parent_key", SUBSCRIBER)
LINE_OF = Relationship("LineOf", LINE, "l_orderkey", ORDER, "1:1")
LINE_PART = Relationship("LinePart", LINE, "l_partkey", PART)
PLACED_BY = Relationship("PlacedBy", ORDER, "o_custkey", CUSTOMER)
PLACES = Relationship(
    "Places", CUSTOMER, "c_custkey", ORDER, "1:N", to_column="o_custkey"
)
CUSTOMER_IN = Relationship("CustomerIn", CUSTOMER, "c_nationkey", NATION)
SUPPLIER_IN = Relationship("SupplierIn", SUPPLIER, "s_nationkey", NATION)
NATION_IN = Relationship("NationIn", NATION, "n_regionkey", REGION)
EVENT_BY = Relationship("EventBy", EVENT, "user_id", CUSTOMER)
LABEL_OF = Relationship("LabelOf", LABEL, "doc_id", DOCUMENT, "1:1")

PLOT_KEY = Key("plot", "premises", ("district_code", "plot_no"))
KEYS = (
    Key("subscriber", "subscribers", ("subscriber_key",)),
    Key("subscriber_version", "subscribers", ("subscriber_key", "updated_at")),
    Key("premise", "premises", ("premise_key",)),
    PLOT_KEY,
    Key("order", "orders", ("o_orderkey",)),
    Key("order_line", "lineitem", ("l_orderkey", "l_linenumber")),
)

PLAN_ENUMERATION = Enumeration(
    "subscribers", "plan_code", ("BASIC", "PLUS", "FAMILY", "PRO")
)
ENUMERATIONS = (
    PLAN_ENUMERATION,
    Enumeration("premises", "premise_kind", ("house", "flat", "office", "farm")),
    Enumeration("orders", "o_orderstatus", ("F", "O")),
    Enumeration("lineitem", "l_returnflag", ("A", "N", "R")),
)

SUBSCRIBER_FEED_SCHEMA = """
    change_id long, subscriber_key long, nickname string, plan_code string, home_premise_key string,
    billing_premise_key string, parent_key long, joined_on date, credit_limit decimal(12, 2), line_count smallint,
    paperless boolean, remarks string, interests array<string>, updated_at timestamp_ntz"""
