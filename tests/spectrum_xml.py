"""Helpers to build synthetic mzML spectra and decode individual spectra with the standard library."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Sequence
from xml.etree import ElementTree

import numpy as np


def build_binary_array_xml(
    name: str, values: Sequence[float], bits: int = 64, compressed: bool = True
) -> str:
    data = np.asarray(values, f"<f{bits // 8}").tobytes()
    param_names = [
        name,
        f"{bits}-bit float",
        "zlib compression" if compressed else "no compression",
    ]
    encoded = base64.encodebytes(zlib.compress(data) if compressed else data).decode()
    params = "".join(
        f'<cvParam name="{param_name}" value=""/>' for param_name in param_names
    )
    return f"<binaryDataArray>{params}<binary>{encoded}</binary></binaryDataArray>"


def build_spectrum_xml(
    mz: Sequence[float] = (100.5, 200.25),
    intensity: Sequence[float] = (0.0, 7.0),
    *,
    index: int = 0,
    level: str = "2",
    time: str = 'value="1.5" unitName="minute"',
    target: float | None = 500.0,
    **encoding,
) -> str:
    window = f'<isolationWindow><cvParam name="isolation window target m/z" value="{target}"/></isolationWindow>'
    arrays = build_binary_array_xml(
        "intensity array", intensity, **encoding
    ) + build_binary_array_xml("m/z array", mz, **encoding)
    return f"""<spectrum index="{index}" defaultArrayLength="{len(mz)}">
        <cvParam name="ms level" value="{level}"/><userParam name="note" value="unknown elements are skipped"/>
        <scanList><scan>
            <cvParam name="scan start time" {time}/><scanWindowList><scanWindow/></scanWindowList>
        </scan></scanList>
        {f"<precursorList><precursor>{window}</precursor></precursorList>" if target else ""}
        <binaryDataArrayList>{arrays}</binaryDataArrayList>
    </spectrum>"""


def decode(xml: str | None) -> dict | None:
    """Return the decoded spectrum fields, or None if the spectrum is invalid."""
    try:
        root = ElementTree.fromstring(xml)
        time = root.find("scanList/scan/cvParam[@name='scan start time']")
        target = root.find(
            "precursorList/precursor/isolationWindow/cvParam[@name='isolation window target m/z']"
        )
        spectrum = {
            "ms_level": int(root.find("cvParam[@name='ms level']").get("value")),
            "rt": float(time.get("value"))
            * {"second": 1, "minute": 60}[time.get("unitName")],
            "isolation_mz": None if target is None else float(target.get("value")),
        }
        for array in root.iter("binaryDataArray"):
            param_names = {param.get("name") for param in array.iter("cvParam")}
            data = base64.b64decode(
                "".join(array.findtext("binary").split()), validate=True
            )
            data = zlib.decompress(data) if "zlib compression" in param_names else data
            values = np.frombuffer(
                data, "<f8" if "64-bit float" in param_names else "<f4"
            )
            spectrum["mz" if "m/z array" in param_names else "intensity"] = (
                values.tolist()
            )
        lengths_match = (
            len(spectrum["mz"])
            == len(spectrum["intensity"])
            == int(root.get("defaultArrayLength"))
        )
        return spectrum if lengths_match and np.isfinite(spectrum["rt"]) else None
    except (
        ElementTree.ParseError,
        zlib.error,
        AttributeError,
        KeyError,
        TypeError,
        ValueError,
    ):
        return None
