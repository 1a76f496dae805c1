"""Default rule set of the marketplace cleaning and reporting jobs.

Every job takes its rules as arguments; these values are the defaults. They
are plain data so that a team can override one rule without touching code.
"""

from __future__ import annotations

import datetime as _dt

# Whole cell values that count as missing when a raw extract is read (the
# usual spreadsheet and dataframe null spellings). A padded variant such as
# " NA" is not missing at read time; the text normaliser handles those.
READ_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# Upper-cased, trimmed text values that the text normaliser turns into null.
# Two of them are the null spelling "None" as misread through Latin-1.
NORMALIZED_NULL_TOKENS = ("NONE", "NÃNE", "NÃ³NE", "NAN", "NULL", "N/A", "NA", "")

# The 27 Brazilian federative unit codes.
STATE_CODES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA",
    "MT", "MS", "MG", "PA", "PB", "PR", "PE", "PI", "RJ", "RN",
    "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# State code -> (display name, capital latitude, capital longitude), used by
# the geographic dashboard metrics.
STATE_INFO = {
    "AC": ("Acre", -9.97499, -67.8243),
    "AL": ("Alagoas", -9.66599, -35.7350),
    "AP": ("Amapá", 0.03493, -51.0694),
    "AM": ("Amazonas", -3.11903, -60.0217),
    "BA": ("Bahia", -12.9714, -38.5014),
    "CE": ("Ceará", -3.71722, -38.5434),
    "DF": ("Distrito Federal", -15.79389, -47.88278),
    "ES": ("Espírito Santo", -20.3155, -40.3128),
    "GO": ("Goiás", -16.6864, -49.2643),
    "MA": ("Maranhão", -2.52972, -44.3028),
    "MT": ("Mato Grosso", -15.6010, -56.0974),
    "MS": ("Mato Grosso do Sul", -20.4697, -54.6201),
    "MG": ("Minas Gerais", -19.9167, -43.9345),
    "PA": ("Pará", -1.45583, -48.4898),
    "PB": ("Paraíba", -7.1195, -34.8641),
    "PR": ("Paraná", -25.4284, -49.2733),
    "PE": ("Pernambuco", -8.04756, -34.8770),
    "PI": ("Piauí", -5.08921, -42.8016),
    "RJ": ("Rio de Janeiro", -22.9068, -43.1729),
    "RN": ("Rio Grande do Norte", -5.79448, -35.2110),
    "RS": ("Rio Grande do Sul", -30.0346, -51.2177),
    "RO": ("Rondônia", -8.76077, -63.8999),
    "RR": ("Roraima", 2.82384, -60.6753),
    "SC": ("Santa Catarina", -27.5954, -48.5480),
    "SE": ("Sergipe", -10.9472, -37.0731),
    "SP": ("São Paulo", -23.5505, -46.6333),
    "TO": ("Tocantins", -10.2491, -48.3243),
}

# Name shown for a state code outside STATE_INFO (null included).
UNKNOWN_STATE_NAME = "No informado"

# Placeholder customer ids carry this marker.
PLACEHOLDER_MARKER = "FAKE_KEY"

# Valid period of order timestamps, both ends included.
ORDER_PERIOD = (_dt.datetime(2016, 1, 1, 0, 0, 0), _dt.datetime(2018, 12, 31, 0, 0, 0))

# Numeric bounds as (low, high, low_inclusive, high_inclusive).
ZIP_BOUNDS = (0, 99999, False, True)
PRICE_BOUNDS = (0, 50000, True, True)
FREIGHT_BOUNDS = (0, 10000, True, True)
PAYMENT_SEQUENCE_BOUNDS = (1, 100, True, True)
INSTALLMENT_BOUNDS = (1, 24, True, True)
PAYMENT_VALUE_BOUNDS = (0, 50000, False, True)
PRODUCT_MEASURE_BOUNDS = (0, 50000, True, True)
REVIEW_SCORE_BOUNDS = (1, 5, True, True)
LATITUDE_BOUNDS = (-34, 6, True, True)
LONGITUDE_BOUNDS = (-75, -33, True, True)

# Country box of the geographic profiles (points drawn on the map) and the
# wider box that flags implausible raw coordinates.
MAP_BOX = ((-33.75, 5.27), (-73.98, -34.79))
WIDE_BOX = ((-40.0, 10.0), (-80.0, -25.0))

# Product category typo fixes: whole value, case-sensitive, applied once.
PRODUCT_CATEGORY_RECODES = {
    "electrncos": "eletronicos",
    "ELETRONICOOS": "eletronicos",
    "Electronics": "eletronicos",
    "categria": "eletronicos",
    "casa_conforto_2": "casa_conforto",
    "eletrodomesticos_2": "eletrodomesticos",
    "nan": None,
}

# Category translation fixes for the Portuguese source name (after lower case).
CATEGORY_SOURCE_RECODES = {
    "electrncos": "eletronicos",
    "eletronicoos": "eletronicos",
    "categria": "eletronicos",
    "casa_conforto_2": "casa_conforto",
}

# Category translation fixes for the English name (after lower case).
CATEGORY_ENGLISH_RECODES = {
    "eletronicos": "electronics",
    "eletronicoos": "electronics",
    "costruction_tools_tools": "construction_tools_tools",
    "costruction_tools_garden": "construction_tools_garden",
    "home_comfort_2": "home_comfort",
    "home_confort": "home_comfort",
    "construction_tools_tools": "construction_tools",
    "la_cuisine": "kitchen",
    "market_place": "marketplace",
}

# Translations added when the cleaned table lacks their source name.
CATEGORY_SEEDS = (
    ("automotivo", "automotive"),
    ("beleza_saude", "health_beauty"),
    ("cool_stuff", "cool_stuff"),
    ("eletroportateis", "small_appliances"),
    ("papelaria", "stationery"),
    ("moveis_decoracao", "furniture_decor"),
    ("alimentos_bebidas", "food_drinks"),
    ("construcao_ferramentas_seguranca", "construction_tools_safety"),
    ("fashion_esporte", "fashion_sport"),
    ("fashion_roupa_feminina", "fashion_female_clothing"),
    ("fashion_underwear_e_moda_praia", "fashion_underwear_beach"),
    ("pc_gamer", "gaming_pc"),
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_food_processors"),
    ("tablets_impressao_imagem", "tablets_printing_image"),
)

# Order status groups of the status-share dashboard metric.
STATUS_GROUPS = (
    ("Completadas", ("delivered", "shipped")),
    ("Canceladas", ("canceled", "unavailable")),
)
DEFAULT_STATUS_GROUP = "En proceso"
