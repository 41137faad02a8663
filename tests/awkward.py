"""Generate a small synthetic warehouse covering edge cases that are rare in real data.

It includes frequent nulls, ties, duplicates, blank and unusual text, extreme dates and amounts,
negative ids, and skew: one client, advisor and day each account for a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from lastro.feeds import FEEDS, Feed, CellFormat

TEXTS = [
    *[
        "a",
        "A",
        "a ",
        "",
        " ",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
        "ｚ",
    ],
    *[
        'say "x", \\ y',
        "one\r\ntwo\rthree\n",
        "<b>&amp;",
        "#1",
        "_x0041_",
        "\x01",
        "N/A",
    ],
    *["001234567890", "999999999.9", " -1e9 ", "1,5"],
]
AMOUNTS = [
    *[
        0,
        0,
        1,
        -1,
        "0.004",
        "-0.001",
        "99.995",
        "1234.5",
        "-1234.5",
        100_000,
        150_000,
        50_000,
    ],
    *[300_000, "299999.9999", -200_000, 700_000, 180_000],
]
MAX_AMOUNT = "9999999999999999.9999"
TIMESTAMPS = [
    *(
        f"2024-{month:02}-{day}"
        for month in (1, 2, 3, 5, 6, 7, 8, 11, 12)
        for day in ("01", "28")
    ),
    *[
        "2023-12-31 23:59:59.999999",
        "2024-03-28 18:00",
        "2018-11-04 00:30",
        "1500-02-28",
    ],
]
VALUES_BY_COLUMN = {
    "sexo": ["F", "M", ""],
    "ativou_em_m": ["Sim", "Não", "Não", "SIM"],
    "evadiu_em_m": ["Sim", "Não", "Não", "Sim "],
    "tipo_pessoa": ["PESSOA FÍSICA", "PESSOA JURÍDICA", "PESSOA JURIDICA"],
    "nome_cliente": [
        "Ágata",
        " ÁGATA ",
        "Agata",
        "",
        " ",
        *(f"Nome {n}" for n in range(40)),
    ],
    "suitability": ["Moderado", "moderado"],
    "segmento": ["Pleno", "Inicial", ""],
    "indexador": ["CDI", "IPCA"],
    "data_nascimento": [f"19{year}-05-01 0{year % 2}:00" for year in range(10, 99)],
    "data_vencimento": [
        "2024-12-28",
        "2024-12-29",
        "2025-03-01",
        "2025-03-31",
        "9999-12-31",
    ],
}
CELLS_BY_NOTATION = {
    CellFormat.TEXT: [*TEXTS, "CDB", "LCI", "null", "Null"],
    CellFormat.ADVISOR: ["7", "7.0", "A7", "007", "7.00", " 7", "7\n", "sem", "nan"],
    CellFormat.WHOLE: [
        "7",
        "7.0",
        " 8 ",
        "1e1",
        "+9",
        "1.5",
        "12,0",
        "9223372036854775808",
        "",
    ],
    CellFormat.AMOUNT: [
        "1",
        "-.5",
        "5.",
        "1e3",
        "0.12345",
        "-0.00005",
        "1,5",
        "1e30",
        "12d",
        "NA",
    ],
    CellFormat.PRICE: ["1834.123456785", "1e3", "1e10", "1.012,34"],
    CellFormat.REAIS: [
        "R$ 1.234,56",
        "-R$\xa012,5",
        "1.234",
        "R$ -",
        "1,2,3",
        "(1)",
        "R $ 1",
        "",
    ],
    CellFormat.PERCENT: ["12,5%", "12,5", "1.050,5 %", "0,0000005%", "%", "CDI + 1%"],
    CellFormat.DATE: [
        *["02/11/2024", "2/1/2024", " 2024-11-30 23:59:59 ", "45600.5", "45625.999999"],
        *["31/10/2024", "31/02/2024", "2024-1-2", "Subtotal", "", "123456"],
    ],
}
CELLS_BY_NOTATION[CellFormat.TIMESTAMP] = CELLS_BY_NOTATION[CellFormat.DATE]

# (file name date, modification time) pairs with tied times, a duplicate name and an invalid date.
DELIVERIES = [
    ("20241031", "2025-01-02"),
    ("20241101", "2025-01-01"),
    ("20241130", "2025-01-03"),
    ("20241130", "2025-01-05"),
    ("20241129", "2025-01-05"),
    ("20241399", "2025-01-04"),
    ("20240628", "2025-01-04"),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    files = [
        {
            "nome_arquivo": f"{feed.kind}_{name_date}_x.xlsx",
            "modificado_em": modified_at,
        }
        for feed in FEEDS
        for name_date, modified_at in dict(DELIVERIES).items()
    ]
    edge_case_names = (
        "saldo__.xlsx",
        "saldo_x.xlsx",
        "Saldo_1_2.xlsx",
        "saldo_1_2.xlsx\n",
        "saldo_\n_.xlsx",
    )
    files += [
        {"nome_arquivo": name, "modificado_em": "2024-01-01"}
        for name in edge_case_names
    ]
    ledger = [
        {
            "nome_arquivo": file["nome_arquivo"],
            "nome_tabela": "tb_saldo",
            "ultima_modificacao": datetime.fromisoformat(file["modificado_em"])
            + timedelta(microseconds=rng.choice([0, 1_000_000, -1_000_001, 10**12])),
        }
        for file in rng.choices(files, k=12)
    ]
    return {
        **{feed.table.name: _stored(feed, rng) for feed in FEEDS},
        **{feed.raw.name: _generate_raw_rows(feed, rng) for feed in FEEDS},
        "tb_profissao": [{"profissao": text} for text in ("a", None, "é", "a")],
        "tb_ativos": [
            {"tipo_ativo": name, "categoria": category}
            for name, category in [
                ("a", None),
                ("a", "Renda Fixa"),
                (None, "x"),
                ("A", "y"),
            ]
        ],
        "tb_rastreamento_arquivos": ledger,
        "workbooks": [{**file, "conteudo": b"x" * rng.randrange(3)} for file in files],
    }


def _stored(feed: Feed, rng: Random) -> list[dict]:
    def generate_value(column: str, sql_type: str) -> object:
        use_hot_value = rng.random() < 1 / 3
        if rng.random() < 0.08:
            return None
        if column in VALUES_BY_COLUMN:
            return rng.choice(VALUES_BY_COLUMN[column])
        if column == "codigo_assessor":
            return (
                "A7" if use_hot_value else rng.choice(["A10", "A2", "a2", *TEXTS[3:9]])
            )
        if sql_type == "bigint":
            return 7 if use_hot_value else rng.randrange(-2, 30)
        if sql_type in ("date", "timestamp_ntz"):
            timestamp = "2024-03-28" if use_hot_value else rng.choice(TIMESTAMPS)
            return timestamp[:10] if sql_type == "date" else timestamp
        if sql_type == "decimal(18,8)":
            return rng.choice(["0.1", "0.12345678", "-0.02", "0.11", 0])
        if sql_type == "decimal(20,4)":
            return (
                MAX_AMOUNT
                if column in ("net_outros", "d3") and use_hot_value
                else rng.choice(AMOUNTS)
            )
        return rng.choice(TEXTS)

    rows = [
        {c: generate_value(c, t) for c, t in feed.table.columns.items()}
        for _ in range(240)
    ]
    rows += rng.choices(rows[:10], k=20)
    ids = rng.sample(range(-100_000, 300_000), len(rows))
    return [{**row, "id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_raw_rows(feed: Feed, rng: Random) -> list[dict]:
    rows = [
        {
            "nome_arquivo": f"{feed.kind}_{name_date}_x.xlsx",
            "modificado_em": modified_at,
            **{
                f.column: rng.choice([None, *CELLS_BY_NOTATION[f.notation]])
                for f in feed.fields
            },
        }
        for name_date, modified_at in DELIVERIES
        for _ in range(rng.choice([1, 2, 4, 30]))
    ]
    line_numbers = rng.sample(range(-1000, 10**12), len(rows))
    return [
        {**row, "linha": line_number}
        for row, line_number in zip(rows, line_numbers, strict=True)
    ]
