"""A slow, direct pandas model of the cleaning and reporting rules.

It is written for clarity, value by value, and serves as the expected result
for the Spark jobs on small tables. It shares no code with the library.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pyarrow.parquet as pq

READ_NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
              "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NORM_NULLS = {"NONE", "NÃNE", "NÃ³NE", "NAN", "NULL", "N/A", "NA", ""}
STATES = {"AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA", "PB", "PR",
          "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO"}
NUM_RE = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
RAW = {
    "customers": "raw_customers", "orders": "raw_orders", "order_items": "raw_order_items",
    "payments": "raw_payments", "reviews": "raw_reviews", "products": "raw_products",
    "sellers": "raw_sellers", "geolocation": "raw_geolocation", "categories": "raw_category_translation",
}


def read(base, table):
    df = pq.read_table(f"{base}/{RAW[table]}.parquet").to_pandas()
    df = df.astype(object).where(df.notna(), None)
    for c in df.columns:
        df[c] = [None if v is None or v in READ_NULLS else v for v in df[c]]
    if "noise_flag" not in df.columns:
        df["noise_flag"] = None
    df["_pos"] = range(len(df))
    return df


def norm(v):
    if v is None:
        return None
    v = v.strip()
    if v.upper() in NORM_NULLS:
        return None
    v = v.encode("latin1", errors="ignore").decode("utf-8", errors="ignore")
    v = unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii")
    v = " ".join(v.split())
    return v or None


def title(v):
    return None if v is None else v.lower().title()


def number(v):
    if v is None:
        return None
    s = v.strip()
    return float(s) if NUM_RE.match(s) else None


def whole(v):
    d = number(v)
    if d is None or d != int(d) or abs(d) >= 9e18:
        return None
    return int(d)


def money(v, lo, hi, lo_incl=True):
    if v is None or not NUM_RE.match(v.strip()):
        return None
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    if (d < lo if lo_incl else d <= lo) or d > hi:
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def ts(v):
    if v is None:
        return None
    s = v.strip()
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?|T(\d{2}):(\d{2}):(\d{2}))?$", s, re.A)
    if m:
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
        h, mi, se = m[4] or m[7] or 0, m[5] or m[8] or 0, m[6] or m[9] or 0
    else:
        m = re.match(r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$", s, re.A)
        if not m:
            return None
        d, mo, y = int(m[1]), int(m[2]), int(m[3])
        h, mi, se = m[4] or 0, m[5] or 0, m[6] or 0
    h, mi, se = int(h), int(mi), int(se)
    if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and se < 60):
        return None
    if y < 1:
        return None
    return dt.datetime(y, mo, d, h, mi, se)


def drop_empty(df):
    cols = [c for c in df.columns if c != "_pos"]
    return df[df[cols].notna().any(axis=1)]


def first_per(df, keys):
    df = df.sort_values("_pos")
    seen, keep = set(), []
    for idx, k in zip(df.index, zip(*[df[c] for c in keys])):
        k = tuple(None if isinstance(v, float) and v != v else v for v in k)
        if k not in seen:
            seen.add(k)
            keep.append(idx)
    return df.loc[keep]


def mode_of(values):
    counts = {}
    for v in values:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    if not counts:
        return None
    best = max(counts.values())
    return min(v for v, n in counts.items() if n == best)


def impute(df, zc, city, state):
    valid = df[df[zc].notna()]
    by_cs, by_s = {}, {}
    for (c, s), g in valid[valid[city].notna() & valid[state].notna()].groupby([city, state]):
        by_cs[(c, s)] = mode_of(list(g[zc]))
    for s, g in valid[valid[state].notna()].groupby(state):
        by_s[s] = mode_of(list(g[zc]))
    out = []
    for z, c, s in zip(df[zc], df[city], df[state]):
        if z is None or pd.isna(z):
            z = by_cs.get((c, s)) if c is not None and s is not None else None
            if z is None and s is not None:
                z = by_s.get(s)
        out.append(None if z is None or pd.isna(z) else int(z))
    df = df.copy()
    df[zc] = out
    return df


def zip_ok(v):
    w = whole(v)
    return w if w is not None and 0 < w <= 99999 else None


def in_range(x, lo, hi):
    return x if x is not None and lo <= x <= hi else None


def clean_customers(base):
    df = drop_empty(read(base, "customers"))
    df["customer_id"] = df["customer_id"].map(norm)
    df = first_per(df[df["customer_id"].notna()], ["customer_id"])
    df["customer_city"] = [title(norm(v)) for v in df["customer_city"]]
    df["customer_state"] = [s if s in STATES else None for s in
                            ((norm(v) or "").upper() or None for v in df["customer_state"])]
    fake = df["customer_id"].str.contains("FAKE_KEY") & df["customer_city"].isna() & df["customer_state"].isna()
    df = df[~fake]
    df["customer_zip_code_prefix"] = [zip_ok(v) for v in df["customer_zip_code_prefix"]]
    df = impute(df, "customer_zip_code_prefix", "customer_city", "customer_state")
    return df[["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]]


def clean_sellers(base):
    df = drop_empty(read(base, "sellers"))
    df["seller_id"] = df["seller_id"].map(norm)
    df["seller_city"] = [None if norm(v) is None else norm(v).lower() for v in df["seller_city"]]
    df["seller_state"] = [s if s in STATES else None for s in
                          ((norm(v) or "").upper() or None for v in df["seller_state"])]
    df = first_per(df[df["seller_id"].notna()], ["seller_id"])
    df["seller_zip_code_prefix"] = [zip_ok(v) for v in df["seller_zip_code_prefix"]]
    df = impute(df, "seller_zip_code_prefix", "seller_city", "seller_state")
    df["seller_city"] = df["seller_city"].map(title)
    return df[["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]]


PRODUCT_RECODES = {"electrncos": "eletronicos", "ELETRONICOOS": "eletronicos", "Electronics": "eletronicos",
                   "categria": "eletronicos", "casa_conforto_2": "casa_conforto",
                   "eletrodomesticos_2": "eletrodomesticos", "nan": None}


def clean_products(base):
    df = drop_empty(read(base, "products"))
    df["product_id"] = df["product_id"].map(norm)
    df["product_category_name"] = [PRODUCT_RECODES.get(x, x) for x in df["product_category_name"].map(norm)]
    df = first_per(df[df["product_id"].notna()], ["product_id"])
    out = df[["product_id", "product_category_name"]].copy()
    for o, s in (("product_name_length", "product_name_lenght"),
                 ("product_description_length", "product_description_lenght"),
                 ("product_photos_qty", "product_photos_qty")):
        out[o] = [in_range(whole(v), 0, 50000) for v in df[s]]
    for m in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"):
        out[m] = [in_range(number(v), 0, 50000) for v in df[m]]
    return out


SRC_RECODES = {"electrncos": "eletronicos", "eletronicoos": "eletronicos", "categria": "eletronicos",
               "casa_conforto_2": "casa_conforto"}
EN_RECODES = {"eletronicos": "electronics", "eletronicoos": "electronics",
              "costruction_tools_tools": "construction_tools_tools",
              "costruction_tools_garden": "construction_tools_garden", "home_comfort_2": "home_comfort",
              "home_confort": "home_comfort", "construction_tools_tools": "construction_tools",
              "la_cuisine": "kitchen", "market_place": "marketplace"}
SEEDS = [("automotivo", "automotive"), ("beleza_saude", "health_beauty"), ("cool_stuff", "cool_stuff"),
         ("eletroportateis", "small_appliances"), ("papelaria", "stationery"),
         ("moveis_decoracao", "furniture_decor"), ("alimentos_bebidas", "food_drinks"),
         ("construcao_ferramentas_seguranca", "construction_tools_safety"), ("fashion_esporte", "fashion_sport"),
         ("fashion_roupa_feminina", "fashion_female_clothing"),
         ("fashion_underwear_e_moda_praia", "fashion_underwear_beach"), ("pc_gamer", "gaming_pc"),
         ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_food_processors"),
         ("tablets_impressao_imagem", "tablets_printing_image")]


def clean_categories(base):
    df = drop_empty(read(base, "categories"))
    def low(v):
        return None if norm(v) is None else norm(v).lower()

    df["product_category_name"] = [SRC_RECODES.get(x, x) for x in df["product_category_name"].map(low)]
    df["product_category_name_english"] = [EN_RECODES.get(x, x) for x in
                                           df["product_category_name_english"].map(low)]
    df = first_per(df[df["product_category_name"].notna()], ["product_category_name"])
    out = df[["product_category_name", "product_category_name_english"]]
    have = set(out["product_category_name"])
    extra = pd.DataFrame([s for s in SEEDS if s[0] not in have], columns=out.columns)
    return pd.concat([out, extra], ignore_index=True)


def clean_geolocation(base):
    df = drop_empty(read(base, "geolocation"))
    df["_zip_value"] = df["geolocation_zip_code_prefix"].map(number)
    key = ["_zip_value", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state", "noise_flag"]
    df = df.sort_values("_pos").drop_duplicates(subset=key)
    out = pd.DataFrame({
        "geolocation_zip_code_prefix": [int(z) if z is not None and not pd.isna(z) and z == int(z) and 0 < z <= 99999
                                        else None for z in df["_zip_value"]],
        "geolocation_lat": [in_range(number(v), -34, 6) for v in df["geolocation_lat"]],
        "geolocation_lng": [in_range(number(v), -75, -33) for v in df["geolocation_lng"]],
        "geolocation_city": [title(norm(v)) for v in df["geolocation_city"]],
        "geolocation_state": [s if s in STATES else None for s in
                              ((norm(v) or "").upper() or None for v in df["geolocation_state"])],
    })
    return out.dropna(subset=["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])


TS_COLS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
           "order_delivered_customer_date", "order_estimated_delivery_date"]
LO, HI = dt.datetime(2016, 1, 1), dt.datetime(2018, 12, 31)


def clean_orders(base, customers):
    df = drop_empty(read(base, "orders"))
    df["order_id"] = df["order_id"].map(norm)
    df["customer_id"] = df["customer_id"].map(norm)
    df["order_status"] = [None if norm(v) is None else norm(v).lower() for v in df["order_status"]]
    df = df[df["order_id"].notna() & df["customer_id"].isin(set(customers["customer_id"]))]
    df = first_per(df, ["order_id"]).copy()
    for c in TS_COLS:
        df[c] = [t if t is not None and LO <= t <= HI else None for t in df[c].map(ts)]
    rows = []
    for p, a, c, d in zip(df["order_purchase_timestamp"], df["order_approved_at"],
                          df["order_delivered_carrier_date"], df["order_delivered_customer_date"]):
        if a is not None and p is not None and a < p:
            a = p
        if c is not None and a is not None and c < a:
            c = None
        if d is not None and c is not None and d < c:
            d = None
        rows.append((a, c, d))
    df["order_approved_at"] = [r[0] for r in rows]
    df["order_delivered_carrier_date"] = [r[1] for r in rows]
    df["order_delivered_customer_date"] = [r[2] for r in rows]
    return df[["order_id", "customer_id", "order_status"] + TS_COLS]


def clean_order_items(base, orders, products, sellers):
    df = drop_empty(read(base, "order_items"))
    for c in ("order_id", "product_id", "seller_id"):
        df[c] = df[c].map(norm)
    df = df[df["order_id"].notna() & df["product_id"].notna()]
    df = df[df["order_id"].isin(set(orders["order_id"])) & df["product_id"].isin(set(products["product_id"]))
            & df["seller_id"].isin(set(sellers["seller_id"]))]
    df = df.copy()
    df["order_item_id"] = df["order_item_id"].map(whole)
    df = first_per(df, ["order_id", "order_item_id"]).copy()
    df["shipping_limit_date"] = df["shipping_limit_date"].map(ts)
    df["price"] = [money(v, 0, 50000) for v in df["price"]]
    df["freight_value"] = [money(v, 0, 10000) for v in df["freight_value"]]
    df = df[df["price"].notna()]
    return df[["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
               "freight_value"]]


def clean_payments(base, orders):
    df = drop_empty(read(base, "payments"))
    df["order_id"] = df["order_id"].map(norm)
    df["payment_type"] = [None if norm(v) is None else norm(v).lower() for v in df["payment_type"]]
    df = df[df["order_id"].notna() & df["order_id"].isin(set(orders["order_id"]))].copy()
    df["payment_sequential"] = df["payment_sequential"].map(whole)
    df = first_per(df, ["order_id", "payment_sequential"]).copy()
    df["payment_sequential"] = [in_range(v, 1, 100) for v in df["payment_sequential"]]
    df["payment_installments"] = [in_range(whole(v), 1, 24) for v in df["payment_installments"]]
    df["payment_value"] = [money(v, 0, 50000, lo_incl=False) for v in df["payment_value"]]
    df = df[df["payment_value"].notna()]
    return df[["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]]


def clean_reviews(base, orders):
    df = drop_empty(read(base, "reviews"))
    for c in ("review_id", "order_id", "review_comment_title", "review_comment_message"):
        df[c] = df[c].map(norm)
    df = df[df["review_id"].notna() & df["order_id"].notna() & df["order_id"].isin(set(orders["order_id"]))]
    df = first_per(df, ["review_id"]).copy()
    df["review_score"] = df["review_score"].map(whole)
    df = df[[s is not None and not pd.isna(s) and 1 <= s <= 5 for s in df["review_score"]]].copy()
    df["review_creation_date"] = df["review_creation_date"].map(ts)
    df["review_answer_timestamp"] = df["review_answer_timestamp"].map(ts)
    df["review_answer_timestamp"] = [None if a is not None and c is not None and a < c else a
                                     for a, c in zip(df["review_answer_timestamp"], df["review_creation_date"])]
    return df[["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
               "review_creation_date", "review_answer_timestamp"]]


def clean_all(base):
    c = {"customers": clean_customers(base), "products": clean_products(base), "sellers": clean_sellers(base),
         "categories": clean_categories(base), "geolocation": clean_geolocation(base)}
    c["orders"] = clean_orders(base, c["customers"])
    c["order_items"] = clean_order_items(base, c["orders"], c["products"], c["sellers"])
    c["payments"] = clean_payments(base, c["orders"])
    c["reviews"] = clean_reviews(base, c["orders"])
    return c


def fact(clean):
    f = clean["order_items"].merge(clean["orders"][["order_id", "customer_id", "order_status",
                                                    "order_purchase_timestamp", "order_delivered_customer_date"]],
                                   on="order_id", how="inner")
    f["purchase_date"] = [None if t is None or pd.isna(t) else t.date() for t in f["order_purchase_timestamp"]]
    f["total_item_value"] = [p + (fr if fr is not None and not pd.isna(fr) else Decimal(0))
                             for p, fr in zip(f["price"], f["freight_value"])]
    return f


def half_up(numerator, denominator, places=2):
    q = Decimal(numerator) / Decimal(denominator)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def dim_product(clean):
    cat = dict(zip(clean["categories"]["product_category_name"], clean["categories"]["product_category_name_english"]))
    p = clean["products"]
    return pd.DataFrame({"product_id": p["product_id"], "product_category_name": p["product_category_name"],
                         "product_category_name_english": [cat.get(c) if c is not None else None
                                                           for c in p["product_category_name"]]})


def dim_payment(clean):
    rows = []
    for oid, g in clean["payments"].groupby("order_id"):
        types = sorted({t for t in g["payment_type"] if t is not None})
        inst = [int(i) for i in g["payment_installments"] if i is not None and not pd.isna(i)]
        rows.append((oid, ", ".join(types) if types else None, max(inst) if inst else None))
    return pd.DataFrame(rows, columns=["order_id", "payment_type", "payment_installments"])


def revenue_by(f, key_values):
    out = {}
    for k, v in zip(key_values, f["total_item_value"]):
        out[k] = out.get(k, Decimal(0)) + v
    return out


STATE_NAMES = {"AC": "Acre", "AL": "Alagoas", "AP": "Amapá", "AM": "Amazonas", "BA": "Bahia", "CE": "Ceará",
               "DF": "Distrito Federal", "ES": "Espírito Santo", "GO": "Goiás", "MA": "Maranhão",
               "MT": "Mato Grosso", "MS": "Mato Grosso do Sul", "MG": "Minas Gerais", "PA": "Pará",
               "PB": "Paraíba", "PR": "Paraná", "PE": "Pernambuco", "PI": "Piauí", "RJ": "Rio de Janeiro",
               "RN": "Rio Grande do Norte", "RS": "Rio Grande do Sul", "RO": "Rondônia", "RR": "Roraima",
               "SC": "Santa Catarina", "SE": "Sergipe", "SP": "São Paulo", "TO": "Tocantins"}
