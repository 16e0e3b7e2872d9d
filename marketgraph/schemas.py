"""Marketplace domain constants and the fixed schemas of all inputs and outputs."""

# Edge types as they appear in the data: like, intent to buy, purchase, seller's offer.
LIKE = "AIME"
INTENT = "VOUT"
PURCHASE = "ACHAT"
OFFER = "PROPOSE"
ACTIONS = (LIKE, INTENT, PURCHASE)

# Node roles, with the event id column and expected id prefix for each.
USER = "user"
SELLER = "seller"
PRODUCT = "product"
ROLES = (USER, SELLER, PRODUCT)
ID_COLUMNS = {USER: "user_id", SELLER: "seller_id", PRODUCT: "product_id"}
ID_PREFIXES = {USER: "usr_", SELLER: "sel_", PRODUCT: "prod_"}

# Field names and types of the JSON event wire format.
WIRE_FIELDS = {
    "timestamp": "string",
    "user_id": "string",
    "user_city": "string",
    "product_id": "string",
    "product_cat": "string",
    "seller_id": "string",
    "action_type": "string",
    "price": "double",
}

# Mappings from table column names to field names in published graphs.
PUBLISHED_NODE_NAMES = {
    "node_id": "id",
    "node_type": "type",
    "in_degree": "inDegree",
    "out_degree": "outDegree",
    "total_degree": "count",
}
PUBLISHED_EDGE_NAMES = {
    "src": "source",
    "dst": "target",
    "edge_type": "type",
    "weight": "weight",
}

NODE_KEY = ("node_id", "node_type")
EDGE_KEY = ("src", "dst", "edge_type")

EVENT_SCHEMA = (
    "timestamp_text string, user_id string, user_city string, product_id string, "
    "product_cat string, seller_id string, action_type string, price double, event_time timestamp"
)
HISTORY_SCHEMA = f"{EVENT_SCHEMA}, batch_id bigint"
NODE_SCHEMA = "node_id string, node_type string, in_degree bigint, out_degree bigint, total_degree bigint"
EDGE_SCHEMA = "src string, dst string, edge_type string, weight bigint"

TABLE_SCHEMAS = {
    "event_lines": "line_id bigint, received_at timestamp, line_text string",
    "event_history": HISTORY_SCHEMA,
    "graph_nodes": NODE_SCHEMA,
    "graph_edges": EDGE_SCHEMA,
    "snapshot_docs": "snapshot_id bigint, run_id bigint, saved_at timestamp, doc_text string",
    "node_positions": "node_id string, x double, y double",
    "category_ranges": "product_cat string, min_price double, max_price double",
}
