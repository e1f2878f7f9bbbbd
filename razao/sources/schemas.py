"""Pinned schemas of the ERP extracts the warehouse consumes.

Column names are the ERP's upper-case codes. Every column is nullable: the
extracts are landed as they come, and cleaning happens in the ledger build.
Reading with a pinned schema keeps a drifting source from silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(7, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ENTRIES = _struct(
    ("CODEMP", INT), ("NUMLCT", LONG), ("TIPLCT", INT), ("ORILCT", STR), ("CODFIL", INT),
    ("DATLCT", TS), ("CTADEB", LONG), ("CTACRE", LONG), ("VLRLCT", MONEY), ("CODHPD", INT),
    ("CPLLCT", STR), ("NUMLOT", LONG), ("TEMRAT", INT), ("TEMAUX", INT), ("DOCLCT", STR),
    ("CGCCPF", LONG), ("SITLCT", INT), ("CODUSU", LONG), ("DATENT", TS), ("HORENT", INT),
    ("OBSCPL", STR), ("NUMFTC", LONG), ("CGCCRE", LONG), ("INDLCT", STR), ("ECDLCT", STR),
    ("DATEXT", TS), ("IDEGED", STR),
)

ALLOCATIONS = _struct(
    ("CODEMP", INT), ("NUMLCT", LONG), ("CTARED", LONG), ("CODCCU", STR), ("DATLCT", TS),
    ("FILRAT", INT), ("PERRAT", PERCENT), ("VLRRAT", MONEY), ("SITRAT", INT), ("DEBCRE", STR),
    ("CTAFIN", LONG), ("NUMFTC", LONG),
)

BATCHES = _struct(("CODEMP", INT), ("NUMLOT", LONG), ("DESLOT", STR), ("SITLOT", INT))

MEMOS = _struct(("CODHPD", INT), ("DESHPD", STR))

COST_CENTERS = _struct(
    ("CODEMP", INT), ("CODCCU", STR), ("DESCCU", STR), ("ABRCCU", STR), ("TIPCCU", INT),
    ("MSKCCU", STR), ("CCUPAI", STR), ("GRUCCU", INT), ("NIVCCU", INT), ("POSCCU", INT),
    ("ANASIN", STR), ("DATALT", TS),
)

ACCOUNTS = _struct(
    ("CODEMP", STR), ("CTARED", STR), ("DESCTA", STR), ("ABRCTA", STR), ("CLACTA", STR),
    ("DATALT", TS),
)

BRANCHES = _struct(
    ("CODEMP", INT), ("CODFIL", INT), ("NOMFIL", STR), ("SIGFIL", STR), ("INSEST", STR),
    ("NUMCGC", LONG), ("ENDFIL", STR), ("CPLEND", STR), ("CEPFIL", INT), ("BAIFIL", STR),
    ("CIDFIL", STR),
)

COMPANIES = _struct(("CODEMP", INT), ("NOMEMP", STR), ("SIGEMP", STR))

MOVEMENTS = _struct(
    ("CODEMP", INT), ("NUMCCO", STR), ("DATMOV", TS), ("SEQMOV", LONG), ("CODTNS", STR),
    ("ORIMCC", STR), ("TIPMCC", STR), ("CODNTG", INT), ("DATCTB", TS), ("DOCMOV", STR),
    ("NUMPRJ", LONG), ("CTAFIN", LONG), ("CTARED", LONG), ("CODCCU", STR), ("HISMOV", STR),
    ("NROCHE", STR), ("VLRMOV", MONEY), ("DEBCRE", STR), ("NOMREC", STR), ("DATLIB", TS),
    ("CODFIL", INT), ("DATGER", TS),
)

# Landed table name -> pinned schema.
SCHEMAS: dict[str, T.StructType] = {
    "e640lct": ENTRIES,
    "e640rat": ALLOCATIONS,
    "e640lot": BATCHES,
    "e046hpd": MEMOS,
    "e044ccu": COST_CENTERS,
    "e045pla": ACCOUNTS,
    "e070fil": BRANCHES,
    "e070emp": COMPANIES,
    "e600mcc": MOVEMENTS,
}

# Natural row keys used when replacing landed rows.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "e640lct": ("CODEMP", "NUMLCT"),
    "e640rat": ("CODEMP", "NUMLCT"),
    "e640lot": ("CODEMP", "NUMLOT"),
    "e046hpd": ("CODHPD",),
    "e044ccu": ("CODEMP", "CODCCU"),
    "e045pla": ("CODEMP", "CTARED"),
    "e070fil": ("CODEMP", "CODFIL"),
    "e070emp": ("CODEMP",),
    "e600mcc": ("CODEMP", "NUMCCO", "DATMOV", "SEQMOV"),
}
