"""Generate a small synthetic test dataset that consists mostly of edge cases."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq

INSTANT = pa.timestamp("us", "UTC")
TEXT = pa.string()
WHOLE = pa.int64()
ACCOUNT_COLUMNS = "booking_date amount title person entry_type sender recipient balance currency".split()
LABEL_COLUMNS = "notes person amount month_text year_text category".split()
CONDITION_FIELDS = ("column_name", "op", "operand")
DELIVERY_SCHEMA = {
    "file_id": WHOLE,
    "file_name": TEXT,
    "arrived_at": INSTANT,
    "content": pa.binary(),
}
SCHEMAS = {
    "account_rows": {"file_name": TEXT, "row_no": WHOLE, "arrived_at": INSTANT}
    | dict.fromkeys(ACCOUNT_COLUMNS, TEXT),
    "card_lines": {
        "file_name": TEXT,
        "line_no": WHOLE,
        "arrived_at": INSTANT,
        "line_text": TEXT,
    },
    "training_rows": {"row_id": WHOLE} | dict.fromkeys(LABEL_COLUMNS, TEXT),
    "account_inbox": DELIVERY_SCHEMA,
    "card_inbox": DELIVERY_SCHEMA,
    "training_uploads": DELIVERY_SCHEMA,
    "category_rules": {
        "ruleset": TEXT,
        "rule_no": WHOLE,
        "category": TEXT,
        "conditions": pa.list_(pa.struct(dict.fromkeys(CONDITION_FIELDS, TEXT))),
    },
    "rule_files": {"file_name": TEXT, "content": TEXT},
}

STEMS = [
    *"a-Vek-1|a-Vek-2|a - Åse - 1|a-Vek|a|a--b|x-y/a-Bo-1|a-Bo-[1] {2}*?|a-100%2F:-1".split(
        "|"
    ),
    *"_a-Vek-1|.a-Vek-1|id7_at8__a-Vek-1|a-\xa0Ib\t-1|".split("|"),
    "a-" + "Ø" * 150 + "-1",
]
DATE_STYLES = [
    ["2025/01/02", "2024/2/29", "2024/12/31", "1678/1/1", "2261/12/31", "", None],
    ["03/04/2025", "3/4/2025", "25/12/2024", "01/07/2023", "", None],
    ["03/04/2025", "25/12/2024", "29/02/2025", "12/25/2024", "00/01/2025"],
    ["03/04/2025 "],
    ["03/04/2025", "2025/03/04"],
    "2025-1-2|05.04.2025|25.12.2024|20250106|20251301|1677/12/31|1/1/2262|2025/1-2| |x".split(
        "|"
    ),
]
AMOUNTS = [
    *"-12,50|-12,50|-100|100,00|-2,675|0,004|-0,00|+5|-,5|-1,2E+03|1e7|-5e-5|\xa0-7\t".split(
        "|"
    ),
    *"-999999999999999,9|1e16|1.234,56|1 000|5-|1d|NaN|Infinity|0x1F|１２| |".split(
        "|"
    ),
    None,
]
TITLES = [
    *"KØBMAND Nord|købmand nord|\tCafé Sol\xa0|a;b|NA|Магазин 12|書店 x|é́ 😀 tank".split(
        "|"
    ),
    *'"quoted"|12" pizza|back\\slash|two\nlines|cr\rhere|100% *_|tank tank a_b|'.split(
        "|"
    ),
    "lang " * 800 + "hotel",
    None,
]
CARD_LINES = [
    "15/12: VAREKØB - BUTIK 1.234,56",
    "03/01: VAREKØB - VAREKØB - TO 5,00 ",
    "04/01:\xa0VAREKØB -  \tHOTEL",
    "16/12: REFUSION -12,00",
    '17/12: A;B "C" D\\E\t9,95',
    "18/12: VAREKØB - 12,00",
    "19/12: 12,00",
    "20/12:  ",
    "21/12: NUL 0,00",
    "22/12: STOR 99.999.999.999.999.999,00",
    ".   EUR 12,00  89,52",
    ".\tUSD 1.000,00 7.000,00 kurs",
    ". SEK 0,00 ...,50",
    ". eur 1,00 7,00",
    " 15/12: INDRYKKET 1,00",
    "15/12: ",
    "Side 2\x0cSaldo ",
    "\xa0",
    "",
]
RARE_CARD_LINES = [
    "29/02: SKUDDAG 1,00",
    "99/99: ALDRIG",
    "05/11: EFTERÅR",
    "32/01: FOR SENT 2,00",
]
FIELDS = (
    "Notes|Notes|Notes|Person|Type|Year|Month|Amount|Amount DKK|Booking date".split("|")
)
EDGE_CASE_FIELDS = ["Sender", "Balance", "Currency", "Project", "Title", "amount", None]
OPERANDS = {
    "contains": [
        "KØB",
        "and n",
        " sol",
        "%",
        "*_",
        "'",
        "\\",
        "МАГАЗИН",
        "12,5",
        "/",
        "",
    ],
    "equals": [" VEK ", "café sol", "100", "100.0", "dec", "na", "0", "actual", ""],
    "startswith": [" CAFÉ", "køb", "2", "tank", "sommer"],
    "endswith": ["SOL ", "nord", ",5", "hotel", "2025"],
    "regex": [
        "^køb.* nord$",
        "(tank|hotel)$",
        "^(x )?CAFÉ",
        "[0-9]{2}[.]5",
        "pi+zza",
        "(",
        "a;b?",
    ],
    "greater_than": ["12.5", " 1e2", "2024", "999,5", "-1"],
    "less_than": ["12.5", "1", "mange", "1e16"],
    "Contains": ["a"],
    None: ["a", None],
}


def generate_timestamp(chance):
    start = datetime.datetime(2025, 1, 30, 23, 30, tzinfo=datetime.UTC)
    return start + datetime.timedelta(
        hours=chance.choice([0, 0, 1, 24, 24 * 31, -24 * 30000])
    )


def positions(chance, count):
    """Return ascending positions with gaps; values may be negative or exceed 32 bits."""
    start = chance.choice([1, 1, -5, 8190, 1 << 40])
    return sorted(chance.sample(range(start, start + count * 3 // 2 + 1), count))


def generate_record(chance, dates, has_extras):
    values = [chance.choice(choices) for choices in (dates, AMOUNTS, TITLES)]
    extras = [
        ["Vek", " Vek", ""],
        ["Transfer", ""],
        ["0-1"],
        [""],
        ["-3,5", "-3"],
        ["EUR"],
    ]
    return dict(
        zip(
            ACCOUNT_COLUMNS,
            values + [chance.choice(e) if has_extras else None for e in extras],
        )
    )


def account_rows(chance):
    rows = []
    for file_index, stem in enumerate(STEMS):
        dates = DATE_STYLES[file_index % len(DATE_STYLES)]
        records = [
            generate_record(chance, dates, file_index % 4 == 3) for _ in range(30)
        ]
        # Duplicate one transaction both within and across files.
        duplicate = {
            "booking_date": dates[0],
            "amount": "-9,0",
            "title": "tvilling",
            "person": "Vek",
        }
        records += [duplicate] * chance.randrange(8)
        chance.shuffle(records)
        metadata = {
            "file_name": f"{stem}.csv",
            "arrived_at": generate_timestamp(chance),
        }
        rows += [
            metadata | r | {"row_no": n}
            for r, n in zip(records, positions(chance, len(records)))
        ]
    return [
        *rows,
        {"file_name": "tom", "row_no": 1, "arrived_at": generate_timestamp(chance)},
    ]


def generate_card_texts(chance):
    choices = CARD_LINES + chance.sample(RARE_CARD_LINES, chance.choice([0, 0, 1, 2]))
    return chance.choices(choices, k=chance.choice([1, 2, 4, 9, 25]))


def card_lines(chance):
    rows = []
    for file_index in range(60):
        texts = [
            text or chance.choice(["", None]) for text in generate_card_texts(chance)
        ]
        metadata = {
            "file_name": f"{file_index}{chance.choice(STEMS)}.txt",
            "arrived_at": generate_timestamp(chance),
        }
        for line_no, text in zip(positions(chance, len(texts)), texts):
            rows += [
                metadata | {"line_no": line_no, "line_text": text}
            ] * chance.choice([1, 1, 3])
    return rows


def encode_lines(chance, lines, encoding):
    """Encode lines with a random line ending; sometimes add a BOM or invalid byte, or return no bytes."""
    line_ending = chance.choice(["\n", "\r\n", "\r"])
    content = (line_ending.join(lines) + chance.choice([line_ending, ""])).encode(
        encoding, "replace"
    )
    bom = "﻿".encode(encoding, "ignore")
    return chance.choices(
        [content, bom + content, content + b"\x81", b""], [14, 4, 1, 1]
    )[0]


def encode_csv(chance, header, records, encoding):
    def format_field(value):
        if set(value) & set(";\r\n") or value.startswith('"') or chance.random() < 0.1:
            return '"' + value.replace('"', '""') + '"'
        return value

    rows = [
        header,
        *([record.get(name) or "" for name in header] for record in records),
    ]
    lines = [";".join(map(format_field, row)) for row in rows]
    extra_line = chance.choices(
        ["", " \t", '""', "kort", ";" * 12, '"åben'], [12, 2, 1, 1, 1, 1]
    )[0]
    lines.insert(chance.randint(1, len(lines)), extra_line)
    return encode_lines(chance, lines, encoding)


def statement_bytes(chance):
    required = ["Booking date", "Amount", "Title"]
    optional = ["Person", "Type", "Sender", "Recipient", "Balance", "Currency"]
    dates = chance.choice(DATE_STYLES)
    count = chance.choice([0, 1, 2, 8, 14])
    records = [
        dict(
            zip(required + optional, generate_record(chance, dates, True).values()),
            Project="Sommerhus",
        )
        for _ in range(count)
    ]
    header = required + chance.sample(
        [*optional, "Project", "Title"], chance.randrange(4)
    )
    chance.shuffle(header)
    return encode_csv(chance, header[chance.random() < 0.1 :], records, "utf-8")


def label(chance):
    merchants = {
        "Food": "KØBMAND",
        "Food::Café": "café €",
        "Car": "Tank",
        " car": "TANK olie",
    }
    category = chance.choices(list(merchants), [8, 5, 4, 1])[0]
    column_choices = [
        chance.choices(
            [f"{merchants[category]} {chance.randrange(30)}", *TITLES[-6:]],
            [60, *[1] * 6],
        ),
        ["Vek", "Vek", "Åse", " Vek", "", None],
        chance.choice([["147,0", "12,5", "-30"]] * 6 + [AMOUNTS]),
        ["Jan", "Feb", "Jul", "Oct", "Dec", "Dec", "Okt", "Jan,Feb", "", None],
        [*["2023", "2024", "2025"] * 5, " 2024\xa0", "0", "0007", "20255", "", None],
        [*[category] * 20, "", None],
    ]
    return dict(zip(LABEL_COLUMNS, map(chance.choice, column_choices)))


def label_bytes(chance):
    columns = ["Notes", "Person", "Amount", "Month", "Year", "Category"]
    records = [
        dict(zip(columns, label(chance).values())) for _ in range(chance.randrange(20))
    ]
    header = chance.sample([*columns, "Type"], chance.choices([7, 6], [8, 1])[0])
    return encode_csv(chance, header, records, "cp1252")


def generate_deliveries(chance, count, suffix, generate_content):
    return [
        {
            "file_id": file_id,
            "file_name": chance.choice(STEMS)
            + chance.choice([*[suffix] * 12, suffix.upper(), ""]),
            "arrived_at": generate_timestamp(chance),
            "content": generate_content(chance),
        }
        for file_id in [-(1 << 63), (1 << 63) - 1, *range(-1, count - 3)]
    ]


def generate_rules(chance, ruleset, count):
    def generate_condition():
        op = chance.choices(list(OPERANDS), [6, 4, 3, 3, 4, 2, 2, 0.3, 0.3])[0]
        field = chance.choice(chance.choices([FIELDS, EDGE_CASE_FIELDS], [5, 1])[0])
        condition = dict(
            zip(CONDITION_FIELDS, (field, op, chance.choice(OPERANDS[op])))
        )
        return condition if chance.random() < 0.98 else None

    def generate_conditions():
        conditions = [generate_condition() for _ in range(chance.choice([1, 1, 2]))]
        # A single always-true condition would shadow all subsequent rules.
        if conditions[0] and conditions[0]["operand"] in ("", "-1"):
            conditions.append(generate_condition())
        return conditions if chance.random() < 0.97 else None

    categories = ["Food", "Food::Café", "Food::Café::", "Car", "::", "", "it's", None]
    return [
        {
            "ruleset": ruleset,
            "rule_no": rule_no,
            "category": chance.choice(categories),
            "conditions": generate_conditions(),
        }
        for rule_no in positions(chance, count)
    ]


def category_rules(chance):
    current = generate_rules(chance, "current", 70)
    draft = generate_rules(chance, "draft", 30)
    current[0]["conditions"] = [
        dict(zip(CONDITION_FIELDS, ("Project", "equals", "sommerhus")))
    ]
    draft[25]["conditions"] = []
    return current + draft + generate_rules(chance, "merchants", 320)


def build(seed=7):
    rng = random.Random(seed)
    tables = {
        "account_rows": account_rows(rng),
        "card_lines": card_lines(rng),
        "training_rows": [label(rng) | {"row_id": n} for n in positions(rng, 200)],
        "account_inbox": generate_deliveries(rng, 90, ".csv", statement_bytes),
        "card_inbox": generate_deliveries(
            rng, 60, ".txt", lambda r: encode_lines(r, generate_card_texts(r), "utf-8")
        ),
        "training_uploads": generate_deliveries(rng, 30, ".csv", label_bytes),
        "category_rules": category_rules(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
