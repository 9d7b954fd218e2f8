"""Read, override and validate the settings (dataclass fields) of learners and cleaning steps."""

import math
from collections.abc import Callable, Mapping
from dataclasses import fields, is_dataclass, replace
from types import UnionType
from typing import Any, TypeVar, get_args, get_origin

T = TypeVar("T")


def get_settings(instance: object) -> dict[str, Any]:
    """Return all current settings as a flat dict, including those of nested dataclasses."""
    settings = {}
    for field in fields(instance):
        value = getattr(instance, field.name)
        settings |= get_settings(value) if is_dataclass(value) else {field.name: value}
    return settings


def with_settings(instance: T, overrides: Mapping[str, Any]) -> T:
    """Return a copy with ``overrides`` applied. Raise ValueError for an unknown setting or a wrong type."""
    known_settings = get_settings(instance)
    if unknown_names := [name for name in overrides if name not in known_settings]:
        raise ValueError(
            f"unknown setting(s) {unknown_names}; choose from {list(known_settings)}"
        )
    changes = {}
    for field in fields(instance):
        if is_dataclass(nested := getattr(instance, field.name)):
            nested_overrides = {
                name: value
                for name, value in overrides.items()
                if name in get_settings(nested)
            }
            changes[field.name] = with_settings(nested, nested_overrides)
        elif field.name in overrides:
            changes[field.name] = _validate_setting_type(
                field.name, overrides[field.name], field.type
            )
    return replace(instance, **changes)


def require_settings(
    instance: object, requirement: str, predicate: Callable[[Any], bool], *names: str
) -> None:
    """Raise ValueError if a named setting fails ``predicate``. Settings that are None are skipped."""
    for name in names:
        if (value := getattr(instance, name)) is not None and not predicate(value):
            raise ValueError(f"{name} must be {requirement}, not {value!r}")


def require_fractions(instance: object, *names: str) -> None:
    """Raise ValueError if a named setting is outside (0, 1]. Settings that are None are skipped."""
    require_settings(
        instance, "above 0 and at most 1", lambda value: 0 < value <= 1, *names
    )


def _validate_setting_type(name: str, value: Any, declared_type: Any) -> Any:
    type_hints = (
        get_args(declared_type)
        if isinstance(declared_type, UnionType)
        else [declared_type]
    )
    allowed_types = [get_origin(hint) or hint for hint in type_hints]
    if type(value) is int and float in allowed_types:
        value = float(value)
    if (
        type(value) not in allowed_types
        or type(value) is float
        and not math.isfinite(value)
    ):
        raise ValueError(
            f"{name} must be {' or '.join(t.__name__ for t in allowed_types)}, not {value!r}"
        )
    return value
