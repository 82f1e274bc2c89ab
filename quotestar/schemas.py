"""Declared schemas: the quote record layout, the staging table and the star.

Nothing in the library infers a schema. Every table is read and written
with one of the StructTypes below so that a file with drifting types fails
loudly instead of silently changing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PRICE = T.DecimalType(13, 2)


@dataclass(frozen=True)
class Field:
    """One positional field of a quote record.

    kind is how the text becomes a staging value:
      int     digits read as a whole number
      date    yyyyMMdd trade date
      text    trimmed text, blank -> NULL
      price   digits with two implied decimals -> decimal(13,2)
      units   digits with two implied decimals, fraction truncated -> long
    """

    name: str
    start: int  # 1-based position in the line
    width: int
    kind: str

    @property
    def numeric(self) -> bool:
        return self.kind in ("int", "price", "units")


# The 245-character quote record: field name, start position (from 1), width
# and conversion, in record order.
RECORD_LAYOUT: tuple[Field, ...] = (
    Field("tipo_registro", 1, 2, "int"),
    Field("data_pregao", 3, 8, "date"),
    Field("cod_bdi", 11, 2, "int"),
    Field("cod_negociacao", 13, 12, "text"),
    Field("tipo_mercado", 25, 3, "int"),
    Field("nome_empresa", 28, 12, "text"),
    Field("especificacao_papel", 40, 10, "text"),
    Field("prazo_dias_merc_termo", 50, 3, "text"),
    Field("moeda_referencia", 53, 4, "text"),
    Field("preco_abertura", 57, 13, "price"),
    Field("preco_maximo", 70, 13, "price"),
    Field("preco_minimo", 83, 13, "price"),
    Field("preco_medio", 96, 13, "price"),
    Field("preco_ultimo_negocio", 109, 13, "price"),
    Field("preco_melhor_oferta_compra", 122, 13, "price"),
    Field("preco_melhor_oferta_venda", 135, 13, "price"),
    Field("numero_negocios", 148, 5, "int"),
    Field("quantidade_papeis_negociados", 153, 18, "int"),
    Field("volume_total_negociado", 171, 18, "units"),
    Field("preco_exercicio", 189, 13, "price"),
    Field("indicador_correcao_precos", 202, 1, "text"),
    Field("data_vencimento", 203, 8, "text"),
    Field("fator_cotacao", 211, 7, "int"),
    Field("preco_exercicio_pontos", 218, 13, "units"),
    Field("cod_isin", 231, 12, "text"),
    Field("num_distribuicao_papel", 243, 3, "int"),
)

RECORD_LENGTH = 245
RECORD_TYPE_QUOTE = "01"
RECORD_TYPE_HEADER = "00"
RECORD_TYPE_TRAILER = "99"

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in RECORD_LAYOUT)

_SPARK_TYPE = {
    "int": T.LongType(),
    "date": T.DateType(),
    "text": T.StringType(),
    "price": PRICE,
    "units": T.LongType(),
}

# Staging table: the surrogate key followed by the 26 parsed record fields.
STAGE_SCHEMA = T.StructType(
    [T.StructField("id_pregao", T.LongType(), True)]
    + [T.StructField(f.name, _SPARK_TYPE[f.kind], True) for f in RECORD_LAYOUT]
)
STAGE_COLUMNS: tuple[str, ...] = tuple(STAGE_SCHEMA.fieldNames())

# Parsed rows before they are staged keep where they came from.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + list(STAGE_SCHEMA.fields)
)
PARSED_COLUMNS: tuple[str, ...] = tuple(PARSED_SCHEMA.fieldNames())

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("dag_id", T.StringType(), True),
        T.StructField("logical_date", T.TimestampType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("ended_at", T.TimestampType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("is_last", T.BooleanType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The fact keeps 17 staging columns, in this order.
FACT_COLUMNS: tuple[str, ...] = (
    "id_pregao",
    "cod_bdi",
    "tipo_mercado",
    "cod_negociacao",
    "especificacao_papel",
    "data_pregao",
    "preco_melhor_oferta_compra",
    "preco_melhor_oferta_venda",
    "moeda_referencia",
    "numero_negocios",
    "preco_abertura",
    "preco_maximo",
    "preco_medio",
    "preco_minimo",
    "preco_ultimo_negocio",
    "tipo_registro",
    "volume_total_negociado",
)

# Keys every fact row must carry; each points at one dimension.
FACT_DIMENSION_KEYS: tuple[str, ...] = (
    "cod_bdi",
    "tipo_mercado",
    "cod_negociacao",
    "especificacao_papel",
)

STAR_TABLES: tuple[str, ...] = (
    "dim_calendar",
    "dim_tipo_mercado",
    "dim_empresas",
    "dim_papeis",
    "dim_cod_bdi",
    "fato_pregao",
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("quarter", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
    ]
)

_code_fields = lambda key, text: [T.StructField(key, T.LongType(), True), T.StructField(text, T.StringType(), True)]

# The star tables as they are stored; the fact also has the trade year that its files are partitioned by.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_calendar": CALENDAR_SCHEMA,
    "dim_tipo_mercado": T.StructType(_code_fields("tipo_mercado", "desc_tipo_mercado")),
    "dim_cod_bdi": T.StructType(_code_fields("cod_bdi", "desc_cod_bdi")),
    "dim_empresas": T.StructType([STAGE_SCHEMA[name] for name in ("cod_negociacao", "nome_empresa")]),
    "dim_papeis": T.StructType([STAGE_SCHEMA[name] for name in ("especificacao_papel", "num_distribuicao_papel", "cod_isin")]),
    "fato_pregao": T.StructType([*[STAGE_SCHEMA[name] for name in FACT_COLUMNS], T.StructField("trade_year", T.IntegerType(), True)]),
}
