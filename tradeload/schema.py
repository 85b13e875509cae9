"""Names, types and layouts of the foreign-trade tables.

The yearly export and import files share eleven columns; imports add freight
and insurance.  Every code is text with leading zeros; measures are decimal
text with ``.`` and are stored as ``decimal(18,4)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXPORT = "EXPORTACAO"
IMPORT = "IMPORTACAO"
FLOWS = (EXPORT, IMPORT)

# File-name prefix of each flow's yearly file (EXP_2023.csv, IMP_2023.csv).
FILE_PREFIX = {EXPORT: "EXP", IMPORT: "IMP"}

# Code columns in file order, with the maximum length the warehouse DDL allows.
CODE_LENGTHS = {
    "co_mes": 2,
    "co_ncm": 8,
    "co_unid": 2,
    "co_pais": 3,
    "sg_uf_ncm": 2,
    "co_via": 2,
    "co_urf": 7,
}
CODE_COLUMNS = tuple(CODE_LENGTHS)

EXPORT_MEASURES = ("qt_estat", "kg_liquido", "vl_fob")
IMPORT_MEASURES = EXPORT_MEASURES + ("vl_frete", "vl_seguro")
MEASURES = {EXPORT: EXPORT_MEASURES, IMPORT: IMPORT_MEASURES}

# Columns of a yearly file, in file order.
FILE_COLUMNS = {flow: ("co_ano",) + CODE_COLUMNS + MEASURES[flow] for flow in FLOWS}

# The header line each yearly file must carry: double-quoted upper-case names.
EXPECTED_HEADER = {
    flow: ";".join(f'"{c.upper()}"' for c in FILE_COLUMNS[flow]) for flow in FLOWS
}

MEASURE_TYPE = T.DecimalType(18, 4)
# Largest absolute value a decimal(18,4) measure may hold is below 10**14.
MEASURE_LIMIT = 10**14

# Stored fact table columns, in DDL order.
STORED_COLUMNS = {flow: FILE_COLUMNS[flow] + ("movimentacao",) for flow in FLOWS}


def stored_schema(flow: str) -> T.StructType:
    fields = [T.StructField("co_ano", T.ShortType())]
    fields += [T.StructField(c, T.StringType()) for c in CODE_COLUMNS]
    fields += [T.StructField(m, MEASURE_TYPE) for m in MEASURES[flow]]
    fields.append(T.StructField("movimentacao", T.StringType()))
    return T.StructType(fields)


def raw_line_schema(flow: str) -> T.StructType:
    fields = [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in FILE_COLUMNS[flow]]
    return T.StructType(fields)


# Lookup files and the columns the loader keeps from each, in the listed order.
LOOKUPS = {
    "pais": ("PAIS.csv", ("CO_PAIS", "NO_PAIS")),
    "urf": ("URF.csv", ("CO_URF", "NO_URF")),
    "via": ("VIA.csv", ("CO_VIA", "NO_VIA")),
    "ncm": ("NCM.csv", ("CO_NCM", "CO_UNID", "CO_SH6", "CO_ISIC_CLASSE", "NO_NCM_POR")),
    "ncm_sh": ("NCM_SH.csv", ("CO_SH6", "NO_SH6_POR", "CO_SH4", "NO_SH4_POR", "CO_SH2", "NO_SH2_POR")),
    "unidade": ("NCM_UNIDADE.csv", ("CO_UNID", "NO_UNID", "SG_UNID")),
    "uf": ("UF.csv", ("CO_UF", "SG_UF", "NO_UF", "NO_REGIAO")),
    "blocos": ("PAIS_BLOCO.csv", ("CO_PAIS", "CO_BLOCO", "NO_BLOCO")),
    "ncm_isic": ("NCM_ISIC.csv", ("CO_ISIC_CLASSE", "NO_ISIC_CLASSE", "CO_ISIC_SECAO", "NO_ISIC_SECAO")),
}

# Key columns of each lookup, for duplicate-key checks.
LOOKUP_KEYS = {name: (cols[0],) for name, (_, cols) in LOOKUPS.items()}
LOOKUP_KEYS["blocos"] = ("CO_PAIS", "CO_BLOCO")

MARKER_SCHEMA = T.StructType(
    [T.StructField("ultima_atualizacao", T.StringType()), T.StructField("ultima_carga", T.StringType())]
)
MARKER_TEXT_LIMIT = 255

# Default reload policy: the closed year reloads only when its row count
# differs from the file, the open year reloads on every refresh.
CLOSED_YEARS = (2022,)
OPEN_YEARS = (2023,)


def fact_file_name(flow: str, year: int) -> str:
    return f"{FILE_PREFIX[flow]}_{year}.csv"
