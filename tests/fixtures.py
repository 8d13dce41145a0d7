"""Small hand-made inputs shared by the tests (all content is made up)."""

from __future__ import annotations

import datetime as dt

DECL_SCHEMA = ("refrendo string, nume_serie bigint, remitente string, marca_comercial string, "
               "modelo_mercaderia string, fech_ingreso timestamp_ntz, unidades double, lote bigint")
DICT_SCHEMA = "modelo_ant string, modelo_nue string, borrar string"


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


# Golden cleaning table: sender, brand, entry date, raw model, units.
GOLDEN_LINES = [
    ("TP-LINK CO", "TP-LINK", "2016-01-05", "archer c50", 10.0),
    ("TP-LINK CO", "TP-LINK", "2016-01-05", "archer c50", 10.0),
    ("tplink ltd", "TP-Link", "2016-01-20", "Archer C50", 5.0),
    ("TP LINK", "TPLINK", "2016-03-31", "wr840n", 7.0),
    ("TP LINK", "tp-link", "2016-03-01", "wr840n", 100.0),
    (None, "TP-LINK", "2016-03-02", "wr840n", 100.0),
    ("TP LINK", None, "2016-03-03", "wr840n", 100.0),
    ("TP LINK", "TP-LINK", "2016-03-04", "sg108", 100.0),
    ("TP LINK", "TP-LINK", "2016-05-05", "unknown", 100.0),
    ("TP LINK", "TP-LINK", None, "wr840n", 100.0),
    ("TP LINK", "TP-LINK", "2015-12-31", "c64", 3.0),
]

GOLDEN_DICTIONARY = [
    ("Archer c50", "Archer C50", None),
    ("WR840N", "TL-WR840N", "NO"),
    ("SG108", "TL-SG108", "SI"),
    ("C64", "Archer C64", None),
]


def golden_declarations(spark, lines=GOLDEN_LINES):
    rows = [("R-1", i + 1, s, b, m, ts(d), u, 201601) for i, (s, b, d, m, u) in enumerate(lines)]
    # The first two lines are one line delivered twice: same number and position.
    rows[1] = rows[0]
    return spark.createDataFrame(rows, DECL_SCHEMA)


def golden_dictionary(spark, extra=()):
    return spark.createDataFrame(list(GOLDEN_DICTIONARY) + list(extra), DICT_SCHEMA)
