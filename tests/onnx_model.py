"""A minimal encoder packaged as a pretrained model folder, serialized without the ONNX package."""

import json

import numpy as np

from tests.support import SMALL_VOCABULARY


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are integers, strings or nested messages."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number * 8) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_mean_embedding_model(embeddings):
    """An ONNX model, made up for this test. A hidden state is its token's embedding plus the mean of the unmasked."""
    float_type = 1
    long_type = 7
    int_attr_type = 2
    ints_attr_type = 7

    def make_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    def make_node(op_type, inputs, output, *attributes):
        return 1, encode_protobuf(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *((5, attr) for attr in attributes)
        )

    sequence_axis_attr, last_axis_attr = (
        encode_protobuf((1, "axes"), (8, axis), (20, ints_attr_type)) for axis in (1, 2)
    )
    graph = encode_protobuf(
        make_node("Gather", ["table", "input_ids"], "embedded"),
        make_node(
            "Cast",
            ["attention_mask"],
            "mask",
            encode_protobuf((1, "to"), (3, float_type), (20, int_attr_type)),
        ),
        make_node("Unsqueeze", ["mask"], "visible", last_axis_attr),
        make_node("Mul", ["embedded", "visible"], "seen"),
        make_node("ReduceSum", ["seen"], "sum", sequence_axis_attr),
        make_node("ReduceSum", ["visible"], "count", sequence_axis_attr),
        make_node("Div", ["sum", "count"], "mean"),
        make_node("Add", ["embedded", "mean"], "hidden"),
        (
            5,
            encode_protobuf(
                *((1, dim) for dim in embeddings.shape),
                (2, float_type),
                (8, "table"),
                (9, embeddings.tobytes())
            ),
        ),
        (11, make_value_info("input_ids", long_type)),
        (11, make_value_info("attention_mask", long_type)),
        (12, make_value_info("hidden", float_type)),
    )
    return encode_protobuf((1, 7), (7, graph), (8, encode_protobuf((2, 11))))


def write_model_folder(folder, width=768):
    """Write the model, its configuration and its vocabulary, and return its embedding table."""
    embeddings = (
        np.random.default_rng(0)
        .normal(size=(len(SMALL_VOCABULARY), width))
        .astype(np.float32)
    )
    folder.mkdir(exist_ok=True)
    (folder / "model.onnx").write_bytes(build_mean_embedding_model(embeddings))
    (folder / "config.json").write_text(
        json.dumps({"vocab_size": len(embeddings), "dim": width})
    )
    (folder / "vocab.txt").write_text("\n".join(SMALL_VOCABULARY))
    return embeddings
