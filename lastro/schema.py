"""Column names and types shared by all jobs, and the tables that do not come from a feed.

Table and column names are Portuguese because they are what the office's SQL users know.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Use decimals for amounts so sums do not depend on task completion order.
MONEY_TYPE = "decimal(20,4)"
RATE_TYPE = "decimal(18,8)"
TOTAL_TYPE = "decimal(30,4)"

MONTH = "data_referencia"
ADVISOR = "codigo_assessor"
CLIENT = "codigo_cliente"
FILE_NAME = "nome_arquivo"
MODIFIED_AT = "modificado_em"
LINE_NUMBER = "linha"

CUSTODY = "net_em_m"
INFLOW = "captacao_liquida_em_m"
REVENUE = "receita_no_mes"


@dataclass(frozen=True, eq=False)
class Table:
    """The declared schema and file layout of a Parquet table.

    If ``dated_by`` is set, the table also has ``data_referencia``: that date truncated to month.
    """

    name: str
    columns: Mapping[str, str]
    dated_by: str | None = None
    partitioned_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def folder(self) -> str:
        return f"{self.name}.parquet"

    @property
    def text_columns(self) -> list[str]:
        return [name for name, sql_type in self.columns.items() if sql_type == "string"]


PROFESSIONS = Table("tb_profissao", {"id": "bigint", "profissao": "string"})

ASSET_TYPES = Table(
    "tb_ativos", {"id": "bigint", "tipo_ativo": "string", "categoria": "string"}
)

LEDGER = Table(
    "tb_rastreamento_arquivos",
    {
        "id": "bigint",
        FILE_NAME: "string",
        "nome_tabela": "string",
        "ultima_modificacao": "timestamp_ntz",
        "ultimo_processamento": "timestamp_ntz",
    },
    required=(FILE_NAME, "nome_tabela", "ultima_modificacao"),
)

# The contents of a landing folder stored as a table, one row per file.
WORKBOOKS = Table(
    "workbooks",
    {FILE_NAME: "string", MODIFIED_AT: "timestamp_ntz", "conteudo": "binary"},
)
