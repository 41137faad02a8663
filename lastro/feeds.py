"""Layouts and load rules for the broker's four report feeds.

Schemas, cleaning, header audits and loaders are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from typing import NamedTuple

from lastro.schema import (
    ADVISOR,
    ASSET_TYPES,
    FILE_NAME,
    LEDGER,
    LINE_NUMBER,
    MODIFIED_AT,
    MONEY_TYPE,
    MONTH,
    PROFESSIONS,
    RATE_TYPE,
    Table,
)


class CellFormat(Enum):
    """A cell's source format and the SQL type it is parsed into."""

    TEXT = "text", "string"
    ADVISOR = "advisor code", "string"
    WHOLE = "whole number", "bigint"
    AMOUNT = "dot-decimal amount", MONEY_TYPE
    PRICE = "dot-decimal unit price", RATE_TYPE
    REAIS = "Brazilian currency", MONEY_TYPE
    PERCENT = "Brazilian percentage", RATE_TYPE
    DATE = "date", "date"
    TIMESTAMP = "date and time", "timestamp_ntz"

    @property
    def sql_type(self) -> str:
        return self.value[1]


class Field(NamedTuple):
    """A mapping from a report's column header to its warehouse column."""

    header: str
    column: str
    notation: CellFormat = CellFormat.TEXT


class LookupRegistration(NamedTuple):
    """A rule to insert new values of feed column ``source`` into lookup column ``entry``."""

    source: str
    lookup: Table
    entry: str
    category: str | None = None


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of one report type.

    An order report covers the month of its latest row; any other report is a snapshot and covers
    the month of the date in its file name.
    """

    kind: str
    fields: tuple[Field, ...]
    dated_by: str
    amount: str
    holds_orders: bool = False
    registers: LookupRegistration | None = None

    @property
    def columns(self) -> list[str]:
        """The fact table columns populated from the report: all except ``id``."""
        return list(self.table.columns)[1:]

    @property
    def date_header(self) -> str | None:
        """The header of the date column, or None if the date comes from the file name."""
        return next((f.header for f in self.fields if f.column == self.dated_by), None)

    @cached_property
    def table(self) -> Table:
        """The fact table."""
        columns = {"id": "bigint"} | {
            f.column: f.notation.sql_type for f in self.fields
        }
        columns.setdefault(self.dated_by, "date")
        return Table(
            f"tb_{self.kind}",
            columns,
            dated_by=self.dated_by,
            partitioned_by=MONTH,
            sorted_by=(ADVISOR, self.dated_by),
        )

    @cached_property
    def raw(self) -> Table:
        """The raw table of unparsed rows. File name and modification time identify a delivery."""
        metadata = {
            LINE_NUMBER: "bigint",
            FILE_NAME: "string",
            MODIFIED_AT: "timestamp_ntz",
        }
        return Table(
            f"raw_{self.kind}", metadata | {f.column: "string" for f in self.fields}
        )

    @cached_property
    def quarantine(self) -> Table | None:
        """The quarantine table for raw snapshot rows whose date conflicts with the file name."""
        if self.holds_orders or self.date_header is None:
            return None
        return Table(f"rejected_{self.kind}", {**self.raw.columns, "reason": "string"})


# Source-to-target column mappings. Header spelling and order match the broker's exports.

POSITIONS = Feed(
    "positivador",
    (
        Field("Assessor", "codigo_assessor", CellFormat.ADVISOR),
        Field("Cliente", "codigo_cliente", CellFormat.WHOLE),
        Field("Profissão", "profissao"),
        Field("Sexo", "sexo"),
        Field("Segmento", "segmento"),
        Field("Data de Cadastro", "data_cadastro", CellFormat.TIMESTAMP),
        Field("Fez Segundo Aporte?", "fez_segundo_aporte"),
        Field("Data de Nascimento", "data_nascimento", CellFormat.TIMESTAMP),
        Field("Status", "status"),
        Field("Ativou em M?", "ativou_em_m"),
        Field("Evadiu em M?", "evadiu_em_m"),
        Field("Operou Bolsa?", "operou_bolsa"),
        Field("Operou Fundo?", "operou_fundo"),
        Field("Operou Renda Fixa?", "operou_renda_fixa"),
        Field(
            "Aplicação Financeira Declarada Ajustada",
            "aplicacao_financeira_declarada_ajustada",
            CellFormat.AMOUNT,
        ),
        Field("Receita no Mês", "receita_no_mes", CellFormat.AMOUNT),
        Field("Receita Bovespa", "receita_bovespa", CellFormat.AMOUNT),
        Field("Receita Futuros", "receita_futuros", CellFormat.AMOUNT),
        Field("Receita RF Bancários", "receita_rf_bancarios", CellFormat.AMOUNT),
        Field("Receita RF Privados", "receita_rf_privados", CellFormat.AMOUNT),
        Field("Receita RF Públicos", "receita_rf_publicos", CellFormat.AMOUNT),
        Field("Captação Bruta em M", "captacao_bruta_em_m", CellFormat.AMOUNT),
        Field("Resgate em M", "resgate_em_m", CellFormat.AMOUNT),
        Field("Captação Líquida em M", "captacao_liquida_em_m", CellFormat.AMOUNT),
        Field("Captação TED", "captacao_ted", CellFormat.AMOUNT),
        Field("Captação ST", "captacao_st", CellFormat.AMOUNT),
        Field("Captação OTA", "captacao_ota", CellFormat.AMOUNT),
        Field("Captação RF", "captacao_rf", CellFormat.AMOUNT),
        Field("Captação TD", "captacao_td", CellFormat.AMOUNT),
        Field("Captação PREV", "captacao_prev", CellFormat.AMOUNT),
        Field("Net em M 1", "net_em_m_1", CellFormat.AMOUNT),
        Field("Net Em M", "net_em_m", CellFormat.AMOUNT),
        Field("Net Renda Fixa", "net_renda_fixa", CellFormat.AMOUNT),
        Field("Net Fundos Imobiliários", "net_fundos_imobiliarios", CellFormat.AMOUNT),
        Field("Net Renda Variável", "net_renda_variavel", CellFormat.AMOUNT),
        Field("Net Fundos", "net_fundos", CellFormat.AMOUNT),
        Field("Net Financeiro", "net_financeiro", CellFormat.AMOUNT),
        Field("Net Previdência", "net_previdencia", CellFormat.AMOUNT),
        Field("Net Outros", "net_outros", CellFormat.AMOUNT),
        Field("Receita Aluguel", "receita_aluguel", CellFormat.AMOUNT),
        Field(
            "Receita Complemento Pacote Corretagem",
            "receita_complemento_pacote_corretagem",
            CellFormat.AMOUNT,
        ),
        Field("Tipo Pessoa", "tipo_pessoa"),
        Field("Data Posição", "data_posicao", CellFormat.TIMESTAMP),
        Field("Data Atualização", "data_atualizacao", CellFormat.TIMESTAMP),
    ),
    dated_by="data_posicao",
    amount="net_em_m",
    registers=LookupRegistration("profissao", PROFESSIONS, "profissao"),
)

RF_ORDERS = Feed(
    "ordens_rf",
    (
        Field("Data", "data_ordem", CellFormat.DATE),
        Field("Cód. assessor", "codigo_assessor", CellFormat.ADVISOR),
        Field("Cód. conta", "codigo_cliente", CellFormat.WHOLE),
        Field("Tipo ativo", "tipo_ativo"),
        Field("Ticker", "ticker"),
        Field("Nome papel", "nome_papel"),
        Field("Indexador", "indexador"),
        Field("Vencimento", "data_vencimento", CellFormat.DATE),
        Field("Tipo operação", "tipo_operacao"),
        Field("Quantidade", "quantidade", CellFormat.WHOLE),
        Field("Volume", "volume", CellFormat.REAIS),
        Field("Receita a dividir", "receita_a_dividir", CellFormat.REAIS),
        Field("PU Cliente", "pu_cliente", CellFormat.PRICE),
        Field("PU TMR", "pu_tmr", CellFormat.PRICE),
        Field("Taxa Cliente", "taxa_cliente", CellFormat.PERCENT),
        Field("Taxa TMR", "taxa_tmr", CellFormat.PERCENT),
    ),
    dated_by="data_ordem",
    amount="volume",
    holds_orders=True,
    registers=LookupRegistration("tipo_ativo", ASSET_TYPES, "tipo_ativo", "Renda Fixa"),
)

RV_ORDERS = Feed(
    "ordens_rv",
    (
        Field("Conta", "codigo_cliente", CellFormat.WHOLE),
        Field("Suitability", "suitability"),
        Field("Cod A", "codigo_assessor", CellFormat.ADVISOR),
        Field("Matriz", "matriz"),
        Field("Ativo", "ticker"),
        Field("Qtd", "quantidade", CellFormat.WHOLE),
        Field("Corretagem", "receita_corretagem", CellFormat.REAIS),
        Field("Volume Negociado", "volume", CellFormat.REAIS),
        Field("Produto", "tipo_produto"),
        Field("Canal", "canal"),
        Field("Tipo de Corretagem", "tipo_corretagem"),
        Field("Mercado", "mercado"),
        Field("Lado", "lado"),
        Field("Data", "data_ordem", CellFormat.DATE),
    ),
    dated_by="data_ordem",
    amount="volume",
    holds_orders=True,
    registers=LookupRegistration(
        "tipo_produto", ASSET_TYPES, "tipo_ativo", "Renda Variável"
    ),
)

BALANCES = Feed(
    "saldo",
    (
        Field("Conta", "codigo_cliente", CellFormat.WHOLE),
        Field("Cliente", "nome_cliente"),
        Field("Assessor", "codigo_assessor", CellFormat.ADVISOR),
        Field("D0", "d0", CellFormat.AMOUNT),
        Field("D+1", "d1", CellFormat.AMOUNT),
        Field("D+2", "d2", CellFormat.AMOUNT),
        Field("D+3", "d3", CellFormat.AMOUNT),
        Field("Total", "saldo_total", CellFormat.AMOUNT),
    ),
    dated_by="data_saldo",
    amount="saldo_total",
)

FEEDS = (POSITIONS, RF_ORDERS, RV_ORDERS, BALANCES)
ORDER_FEEDS = (RF_ORDERS, RV_ORDERS)
WAREHOUSE_TABLES = (*(feed.table for feed in FEEDS), PROFESSIONS, ASSET_TYPES, LEDGER)

# The broker's breakdown columns for assets under custody, net inflow, revenue and cash.
ASSET_CLASSES = (
    "net_renda_fixa",
    "net_fundos_imobiliarios",
    "net_renda_variavel",
    "net_fundos",
    "net_financeiro",
    "net_previdencia",
    "net_outros",
)
INFLOW_CHANNELS = (
    "captacao_ted",
    "captacao_st",
    "captacao_ota",
    "captacao_rf",
    "captacao_td",
    "captacao_prev",
)
REVENUE_SOURCES = (
    "receita_bovespa",
    "receita_futuros",
    "receita_rf_bancarios",
    "receita_rf_privados",
    "receita_rf_publicos",
    "receita_aluguel",
    "receita_complemento_pacote_corretagem",
)
SETTLEMENT_DAYS = ("d0", "d1", "d2", "d3")
