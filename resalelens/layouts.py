"""The three CSV layouts the collectors write, and how listing columns map to them."""

# Export column name for each listing column, in file order (scripted collector layout).
SCRIPT_FIELDS = (
    ("listing_id", "id"), ("title", "titulo"), ("brand", "marca"), ("list_price", "preco_original"),
    ("price", "preco_atual"), ("discount_pct", "desconto_pct"), ("has_discount", "tem_desconto"),
    ("size", "tamanho"), ("free_shipping", "frete_gratis"), ("is_used", "usado"), ("seller", "vendedor"),
    ("store_path", "loja_path"), ("subcategory", "subcategoria"), ("category", "categoria"), ("tag", "tag"),
)
# The browser collector names the store column "loja".
BROWSER_FIELDS = tuple((c, "loja" if n == "loja_path" else n) for c, n in SCRIPT_FIELDS)
# The sample export has no store path and no tag.
SAMPLE_FIELDS = tuple((c, n) for c, n in SCRIPT_FIELDS if c not in ("store_path", "tag"))

LAYOUT_FIELDS = {"script": SCRIPT_FIELDS, "browser": BROWSER_FIELDS, "sample": SAMPLE_FIELDS}
HEADERS = {name: ";".join(n for _, n in fields) for name, fields in LAYOUT_FIELDS.items()}

TEXT_COLUMNS = ("listing_id", "title", "brand", "size", "seller", "store_path", "subcategory", "category", "tag")
MONEY_COLUMNS = ("list_price", "price", "discount_pct")
FLAG_COLUMNS = ("has_discount", "free_shipping", "is_used")
SEPARATOR = ";"
