"""Business settings that a school network can configure without code changes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

PASS_MARK = 3.0
TOP_SCORE = 5.0
SCALE_MODES = ("auto", "native", "percent")
DATE_FORMATS = ("yyyy-M-d", "yyyy-M-d H:m:s", "yyyy/M/d", "M/d/yyyy")

# Maps the config keys of a settings file or profile to Settings fields.
_FIELD_BY_CONFIG_KEY = {
    "aprobacion_minima": "pass_mark",
    "escala_maxima": "top_score",
    "modo_escala": "scale_mode",
    "formatos_fecha": "date_formats",
    "estricto": "strict",
}


@dataclass(frozen=True)
class Settings:
    """Validated settings for a run.

    Attributes:
        pass_mark: Minimum passing score.
        top_score: Maximum score on the network's grading scale.
        scale_mode: ``auto`` detects whether each delivery's scores are percentages,
            ``native`` never rescales and ``percent`` always does.
        date_formats: Accepted birth date formats, tried in order.
        strict: Whether one rejected source file fails the whole run.
    """

    pass_mark: float = PASS_MARK
    top_score: float = TOP_SCORE
    scale_mode: str = "auto"
    date_formats: tuple[str, ...] = DATE_FORMATS
    strict: bool = False

    def __post_init__(self) -> None:
        for name in ("pass_mark", "top_score"):
            value = getattr(self, name)
            is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
            if not (is_number and math.isfinite(value) and value > 0):
                raise ValueError(
                    f"{name} must be a finite positive number, not {value!r}"
                )
        if self.scale_mode not in SCALE_MODES:
            raise ValueError(
                f"scale_mode must be one of {SCALE_MODES}, not {self.scale_mode!r}"
            )
        if isinstance(self.date_formats, str) or not self.date_formats:
            raise ValueError(
                f"date_formats must be a list of formats, not {self.date_formats!r}"
            )
        if not isinstance(self.strict, bool):
            raise ValueError(f"strict must be true or false, not {self.strict!r}")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from Spanish config keys, ignoring unknown keys and defaulting missing or null values."""
        return cls(
            **{
                _FIELD_BY_CONFIG_KEY[key]: (
                    tuple(value) if isinstance(value, list) else value
                )
                for key, value in config.items()
                if key in _FIELD_BY_CONFIG_KEY and value is not None
            }
        )

    def to_mapping(self) -> dict[str, Any]:
        """Return the settings as a dict with the config keys that ``from_mapping`` accepts."""
        return {
            key: getattr(self, field) for key, field in _FIELD_BY_CONFIG_KEY.items()
        }

    @classmethod
    def from_yaml(cls, path: str) -> Settings:
        """Load settings from a YAML file on the submitting machine."""
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "reading a settings file needs the PyYAML package"
            ) from error
        try:
            config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        except yaml.YAMLError as error:
            raise ValueError(f"{path} isn't valid YAML: {error}") from error
        if not isinstance(config, dict):
            raise ValueError(f"{path} must hold 'key: value' pairs")
        return cls.from_mapping(config)


DEFAULTS = Settings()
