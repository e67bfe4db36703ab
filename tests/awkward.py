"""Staging tables made mostly of edge cases. All values, including the corrupted text, are synthetic test data."""

from datetime import datetime
from random import Random

from starmill.sources.staging import ORDER_HEADERS

_BLANK_VALUES = [None, "", "  "]
_MULTILINE_NOTE = " obs: " + 'entregar "cedo"; portão\\azul\n' * 6

_RAW_TIMESTAMPS = [
    "09/01/2023 12:00 AM",
    "9/1/2023 12:05 pm",
    "10/31/2023 11:59 PM",
    "11/05/2023 01:30 AM",
    " 12/03/2023 02:10 Pm ",
    "12/31/2023 09:00 AM",
    "1/1/2024 3:00 am",
    "02/29/2024 10:00 AM",
    "03/10/2024 02:30 AM",
    "03/31/2024 11:59 PM",
] * 3 + [
    "08/31/2023 11:59 PM",
    "04/22/2024 08:00 AM",
    "04/23/2024 08:00 AM",
    "02/29/1500 01:00 PM",
    "10/10/1582 01:00 PM",
    "02/30/2024 01:00 PM",
    "25/12/2023 01:00 PM",
    "12/03/2023 00:10 AM",
    "12/03/2023 14:10",
    "2023-12-03 14:10:00",
    "12/03/2023  02:10 PM",
    "12/03/2023 02:10 PM\n",
    "01/01/0000 01:00 AM",
    *_BLANK_VALUES,
]
_RAW_DATES = [
    "2023-09-01",
    "2023-10-31",
    "2023-11-06",
    "2023-12-04",
    " 2024-01-02",
    "2024-02-29 10:00:00",
    "2024-03-11 ",
    "2024-04-22",
    "2024-04-23",
    "2023-08-15",
    "2025-01-01",
    "2023-02-29",
    "2023-12-04T10:00",
    "2023-1-4",
    "0000-00-00",
    "04/12/2023",
    "\t2023-12-04",
    "-",
    *_BLANK_VALUES,
    *_BLANK_VALUES,
]
_STORE_NAMES = [
    "Loja São João",
    "Loja Itá",
    "Loja Praia",
    "Loja Praia",
    "Loja Vale/SC",
    " Loja  Serra ",
    "Nao Informado",
    "Loja Sem Código",
    "Loja Sombra",
    "Loja Ita 2",
    "Ab",
    "Loja Longa" + _MULTILINE_NOTE,
    "",
    None,
]
_STORE_CODES = [
    "S1",
    "s2",
    " S3",
    "S4",
    "Ś5",
    "S6",
    "S7",
    "",
    "S9",
    "s1",
    "S11",
    "S12",
    "S13",
    "R1",
]
_STORE_NAME_VARIANTS = _STORE_NAMES * 2 + [
    "LOJA SAO JOAO",
    "loja sa\u0303o joa\u0303o /SC",
    "Loja   Itá/SC/SC",
    "Loja Vale/sc",
    "/SC",
    "Loja\u00a0Praia",
    "Lj SJ",
    "lj sj",
    "Apelido",
    "Cadeia 1",
    "Perdida",
    "Loja Nova",
    "Nova",
    "Loja Sao Jaoo",
    "Loja Ita 3",
    "oja Prai",
    "A",
    "Loja Longa" + _MULTILINE_NOTE[:-1],
    "Loja SÃ£o JoÃ£o",
    "Loja 🐕 Praia",
]
_ORDER_FIELDS = {
    "ordered_at": _RAW_TIMESTAMPS,
    "integrated_at": _RAW_TIMESTAMPS,
    "store_code": [*_STORE_CODES, "S2 ", "S5", "N/I", "S99", *_BLANK_VALUES],
    "store_name": _STORE_NAME_VARIANTS,
    "category_raw": [
        "Ração",
        "RACAO",
        "ração ",
        "Rac\u0327a\u0303o",
        "Rcao",
        "Rcaos",
        "Ração Medicamentosa",
        "Méd.",
        "Petisco",
        "Petsco",
        "Higiene",
        "Brinquedo para gato",
        "Brinq.",
        "Acessório",
        "Serviço",
        "Outros",
        "Não Informado",
        "Nao Informado",
        "RaÃ§Ã£o",
        "RaÃ§ão",
        "Ã\x83Â§",
        "Outros" + _MULTILINE_NOTE,
        "Outro" + _MULTILINE_NOTE,
        "\u0301",
        "a",
        "b",
        *_BLANK_VALUES,
    ],
    "discount_raw": [
        "S",
        " sim ",
        "x",
        "True",
        "1",
        "N",
        "Não",
        "f",
        "0",
        "NÃ£o",
        "sim\t",
        "talvez",
        *_BLANK_VALUES,
    ],
    "channel_raw": [
        "WhatsApp",
        "app da loja",
        "site da loja",
        "Loja Física",
        "Tél.",
        "Totem",
        *_BLANK_VALUES,
    ],
    "items_raw": [
        "1",
        "2",
        "2",
        "03",
        " 3 ",
        "0",
        "-2",
        "999999999",
        "1234567890",
        "+1",
        "2.5",
        "4 un",
        " - ",
        *_BLANK_VALUES,
    ],
    "value_raw": [
        "R$ 2.310,75",
        "2310.75",
        "2310,75",
        "2.310",
        "-2.310",
        "0.310",
        "1.234.567",
        "12.3456",
        "0,005",
        "-0,005",
        "10",
        "10",
        "0,00",
        "-R$1,99 ",
        "1,234.56",
        "R$ 1 000,10",
        "9999999999999.995",
        "1e3",
        "1,2,3",
        ".5",
        "5.",
        "R$\u00a010,00",
        "R$ -",
        "-",
        *_BLANK_VALUES,
    ],
    **dict.fromkeys(
        ["picked_on", "invoiced_on", "dispatched_on", "delivered_on"], _RAW_DATES
    ),
}
_STORE_FIELDS = {
    "city": ["Itá", " ITA", *_BLANK_VALUES],
    "state_code": ["SC", " sc", *_BLANK_VALUES],
    "macro_region": ["Vale", None],
    "population": ["52.607", "8000", "8000", " 1.6.0.0 ", "3", "0", "12 mil", None],
    "sales_area": ["149", "149", "150", "400", "401", "1.200", "120,5", "-"],
    "tier": [
        "Topázio",
        "TOPAZIO ",
        "Jade",
        "jade",
        "Safira",
        "Não informado",
        *_BLANK_VALUES,
    ],
    "store_format": ["Galpão", ""],
}
_REGION_FIELDS = {
    "store_code": [*_STORE_CODES[:7], "S2", "S5", "s3 ", "S11", "S99", "R1", None],
    "region_code": ["R1", " r1", "Ŕ2", "R3", "R4", "R5", "R6", "R7", "S1", "", None],
    "region_name": ["Vale", "VALE", "Válé", " Costa", *_BLANK_VALUES],
    "division": ["Norte", "norte", "Égua", *_BLANK_VALUES],
    "households": ["120.500", "9.700", "9.700", "0", "muitos", None],
    "weight": [
        "1",
        "0.5",
        " 0.25 ",
        "0.3333",
        "0.3333",
        "0.33335",
        "0",
        "60",
        "99.99995",
        "0,65",
        "60%",
        "-0.5",
        None,
    ],
}
_ALIASES = [
    ("Lj SJ", " "),
    ("Lj SJ", "Loja São João"),
    ("LJ  SJ", "Loja Itá"),
    ("Apelido", "loja praia/SC"),
    ("Loja Sombra", "Loja Fechada"),
    ("Loja Vale", "Loja Vale"),
    ("Perdida", "Loja Fechada"),
    ("Nova", "Loja Nova"),
    (None, "Loja Itá"),
    ("/SC", "Loja Itá"),
    ("Volta A", "Volta B"),
    ("Volta B", "Volta A"),
    ("Antes", "Volta A"),
    *((f"Cadeia {step}", f"Cadeia {step + 1}") for step in range(1, 6)),
    ("Cadeia 6", "Loja Vale"),
]
_EXTRACT_TIMES = [
    datetime(2023, 9, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 9),
    datetime(2024, 1, 1, 3),
    datetime(2024, 3, 10, 2, 31),
    datetime(2024, 4, 22, 23, 59),
    datetime(2024, 4, 23),
    datetime(2024, 6, 1),
]
_MALFORMED_LINES = [
    None,
    "",
    "\r",
    "a;b",
    ";" * 14,
    'a"b' + ";" * 13,
    '"a"b' + ";" * 13,
    ";" * 13 + '"a"\r\r',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_row(fields: dict[str, list], **fixed_values) -> dict:
        return {
            **fixed_values,
            **{name: rng.choice(values) for name, values in fields.items()},
        }

    def generate_order(num_order_ids: int) -> dict:
        return generate_row(
            _ORDER_FIELDS,
            order_no=rng.choice(
                ["", " ", "p1", *(f"P{n}" for n in range(num_order_ids))]
            ),
        )

    def to_csv_line(row: dict) -> str:
        fields = (row[name] or "" for name in ORDER_HEADERS)
        quoted = (
            '"' + field.replace('"', '""') + '"' if rng.random() < 0.6 else field
            for field in fields
        )
        return ";".join(quoted) + rng.choice(["", "\r"])

    orders = [generate_order(500) for _ in range(600)]
    messages = [
        {
            "delta_id": n,
            "extracted_at": datetime(2024, 5, rng.randint(1, 3)),
            **generate_order(rng.choice([20, 700])),
        }
        for n in range(150)
    ]
    messages += [
        {**messages[0], "delta_id": 150 + n, "category_raw": text}
        for n, text in enumerate(["novo", "Novo"])
    ]
    stores = [
        generate_row(_STORE_FIELDS, store_code=code, store_name=name)
        for code, name in zip(_STORE_CODES, _STORE_NAMES)
    ]
    extracts = [{**stores[0], "extracted_at": datetime(2024, 7, 1)}] + [
        generate_row(
            _STORE_FIELDS,
            store_code=code,
            store_name=name,
            extracted_at=rng.choice(_EXTRACT_TIMES),
        )
        for code, name in [
            *zip(_STORE_CODES[:9], _STORE_NAMES),
            ("S20", "Loja Nova"),
            ("A21", "Loja Praia"),
        ]
        * 8
    ]
    lines = [to_csv_line(generate_order(900)) for _ in range(80)]
    return {
        "stg_order": orders + orders[:30] + orders[:1] * 300,
        "stg_order_delta": messages + messages[:10],
        "order_file_line": [
            {
                "line_id": n,
                "file_name": f"file{n // 40}",
                "line_no": n % 40 + 1,
                "line_text": text,
            }
            for n, text in enumerate([*lines, *lines[:10], ";" * 13, *_MALFORMED_LINES])
        ],
        "stg_store": stores,
        "stg_store_extract": [
            {"extract_id": n, **row} for n, row in enumerate(extracts)
        ],
        "stg_store_region": [generate_row(_REGION_FIELDS) for _ in range(40)]
        + [
            {"store_code": "S12", "region_code": "R8", "weight": "1"},
            {"store_code": "", "region_code": "R9"},
        ],
        "store_alias": [
            {"alias_id": n, "alias_name": a, "store_name": s}
            for n, (a, s) in enumerate(_ALIASES)
        ],
    }
