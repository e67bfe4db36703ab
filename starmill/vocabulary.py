"""The retail chain's business vocabulary: labels, cleaning rules and the reporting period."""

from dataclasses import dataclass
from datetime import date

# Surrogate key, code and label of a dimension's unknown member.
UNKNOWN_KEY = -1
UNKNOWN_CODE = "N/I"
UNKNOWN_LABEL = "Nao Informado"

# Placeholder for a rolled-up column in a subtotal row.
ALL = "ALL"

YES = "Sim"
NO = "Nao"

# Accepted values of the discount flag, after trimming and normalizing case and accents.
FLAG_SPELLINGS = {
    YES: ("S", "SIM", "1", "X", "TRUE", "V"),
    NO: ("N", "NAO", "0", "FALSE", "F"),
}

# Maps a substring to its product category. The first match wins: MED comes before RA
# so that medicated food is classified as medication.
CATEGORY_RULES = {
    "MED": "Medicamento",
    "PETISC": "Petisco",
    "RA": "Racao",
    "HIG": "Higiene",
    "BRINQ": "Brinquedo",
    "ACESS": "Acessorio",
    "SERV": "Servico",
}

# Maps each category group to its categories.
CATEGORY_GROUPS = {
    "Saude e Higiene": ("Medicamento", "Higiene"),
    "Alimentacao": ("Petisco", "Racao"),
    "Bem-estar": ("Brinquedo", "Acessorio", "Servico"),
}

# Maps a substring to its sales channel. WHATS comes before APP because "WhatsApp" matches both.
CHANNEL_RULES = {
    "WHATS": "WhatsApp",
    "APP": "App",
    "SITE": "Site",
    "LOJA": "Loja Fisica",
    "TEL": "Telefone",
}

# Maps each store size to its inclusive sales area range in whole square metres; None means unbounded.
SIZE_BANDS = {
    "Pequena": (None, 149),
    "Media": (150, 400),
    "Grande": (401, None),
}

CATEGORIES = (*CATEGORY_RULES.values(), UNKNOWN_LABEL)
CHANNELS = (*CHANNEL_RULES.values(), UNKNOWN_LABEL)
FLAGS = (*FLAG_SPELLINGS, UNKNOWN_LABEL)
SIZES = (*SIZE_BANDS, UNKNOWN_LABEL)

# Prefix and suffix found in manually entered amounts and store names.
CURRENCY_SIGN = "R$"
STATE_SUFFIX = "/SC"

# Calendar labels. Months start at January and weekdays at Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Marco",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo")

# An order has five milestones. A stage spans two consecutive milestones, and its lag is its duration in days.
MILESTONES = (
    "integrated_on",
    "picked_on",
    "invoiced_on",
    "dispatched_on",
    "delivered_on",
)
LOGISTICS_DATES = MILESTONES[1:]
PROGRESS = ("received", "picked", "invoiced", "dispatched", "delivered")
STAGE_LAGS = {
    "pick": "days_to_pick",
    "invoice": "days_to_invoice",
    "dispatch": "days_to_dispatch",
    "deliver": "days_to_deliver",
}
LAGS = (*STAGE_LAGS.values(), "days_total")


@dataclass(frozen=True)
class Period:
    """The date range covered by one extract.

    Orders were placed from `first_day` to `last_order_day`, and the extract is a snapshot of their
    state at the end of `as_of`. The calendar runs from `first_day` to `as_of`.
    """

    first_day: date = date(2023, 9, 1)
    last_order_day: date = date(2024, 3, 31)
    as_of: date = date(2024, 4, 22)

    def __post_init__(self) -> None:
        if not self.first_day <= self.last_order_day <= self.as_of:
            raise ValueError(f"the days of {self} are out of order")

    @property
    def calendar_days(self) -> int:
        return (self.as_of - self.first_day).days + 1

    @property
    def last_month_start(self) -> date:
        """First day of the last order month, which models hold out from training."""
        return self.last_order_day.replace(day=1)


DEFAULT_PERIOD = Period()
