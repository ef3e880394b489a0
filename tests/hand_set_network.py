"""A synthetic ONNX model for tests, with hard-coded rather than trained weights.

It has a real detector's input and output layout, and detects one object per blue value among the
pixels whose red channel is 255. Protobuf fields are encoded directly, so ``onnx`` is not needed.
"""

import numpy as np

_FLOAT, _INT64 = 1, 7


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + _encode_varint(number >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for tag, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(tag << 3) + _encode_varint(value)
        else:
            value = value.encode() if isinstance(value, str) else value
            encoded += _encode_varint(tag << 3 | 2) + _encode_varint(len(value)) + value
    return encoded


def _encode_attribute(name: str, value: int | str) -> bytes:
    tag, attribute_type = (3, 2) if isinstance(value, int) else (4, 3)
    return _encode_message((1, name), (tag, value), (20, attribute_type))


class _Graph:
    def __init__(self):
        self.fields = []

    def constant(self, values: object, data_type: int = _INT64) -> str:
        array = np.asarray(values, "<i8" if data_type == _INT64 else "<f4")
        name = f"constant{len(self.fields)}"
        dims = [(1, dim) for dim in array.shape]
        self.fields.append(
            (5, _encode_message(*dims, (2, data_type), (8, name), (9, array.tobytes())))
        )
        return name

    def __call__(self, operator: str, *inputs: str, **attributes: int | str) -> str:
        name = f"value{len(self.fields)}"
        attr_fields = [
            (5, _encode_attribute(key, value)) for key, value in attributes.items()
        ]
        input_fields = [(1, input_name) for input_name in inputs]
        self.fields.append(
            (1, _encode_message(*input_fields, (2, name), (4, operator), *attr_fields))
        )
        return name

    def model(
        self, input_spec: tuple[str, list], output_spec: tuple[str, list]
    ) -> bytes:
        def value_info(name: str, shape: list[int | str]) -> bytes:
            dims = [
                (1, _encode_message((1 if isinstance(dim, int) else 2, dim)))
                for dim in shape
            ]
            type_proto = _encode_message(
                (1, _encode_message((1, _FLOAT), (2, _encode_message(*dims))))
            )
            return _encode_message((1, name), (2, type_proto))

        graph = _encode_message(
            *self.fields,
            (2, "painted"),
            (11, value_info(*input_spec)),
            (12, value_info(*output_spec)),
        )
        return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 18))))


def network_bytes(
    n_classes: int, input_shape: tuple = ("n", 3, "height", "width")
) -> bytes:
    """Return the serialized model, which outputs 256 candidate boxes, one per blue value."""
    g = _Graph()
    one = g.constant(1, _FLOAT)
    half = g.constant(0.5, _FLOAT)
    flat = g("Reshape", "images", g.constant([0, 3, -1]))
    levels = g("Round", g("Mul", flat, g.constant(255, _FLOAT)))
    red, green, blue = (
        g("Gather", levels, g.constant([channel]), axis=1) for channel in range(3)
    )
    object_mask = g("Equal", red, g.constant(255, _FLOAT))
    candidate_index = g(
        "Where", object_mask, g("Cast", blue, to=_INT64), g.constant(256)
    )

    width = g("Gather", g("Shape", "images"), g.constant(3))
    pixel = g(
        "Range",
        g.constant(0),
        g("Gather", g("Shape", red), g.constant(2)),
        g.constant(1),
    )
    x, y = (g("Cast", g(op, pixel, width), to=_FLOAT) for op in ("Mod", "Div"))
    scatter_shape = g("Concat", g("Shape", red, end=2), g.constant([257]), axis=0)
    initial = g("Expand", g.constant(-1e6, _FLOAT), scatter_shape)

    def max_per_candidate(values: str) -> str:
        values = g("Expand", values, g("Shape", red))
        maxima = g(
            "ScatterElements", initial, candidate_index, values, axis=2, reduction="max"
        )
        return g("Gather", maxima, g.constant(range(256)), axis=2)

    lows = [g("Neg", max_per_candidate(g("Neg", axis))) for axis in (x, y)]
    highs = [g("Add", max_per_candidate(axis), one) for axis in (x, y)]
    centres = [g("Mul", g("Add", low, high), half) for low, high in zip(lows, highs)]
    sizes = [g("Sub", high, low) for low, high in zip(lows, highs)]
    class_codes = g.constant(np.arange(1, n_classes + 1)[:, None], _FLOAT)
    scores = g("Cast", g("Equal", max_per_candidate(green), class_codes), to=_FLOAT)
    output = g("Concat", *centres, *sizes, scores, axis=1)
    return g.model(
        ("images", list(input_shape)), (output, [input_shape[0], 4 + n_classes, 256])
    )
