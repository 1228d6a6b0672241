"""Stream VByte, a byte-aligned codec for 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each integer is stored as its one to four low-order bytes in the data stream. A control byte holds
the byte length minus one of four integers, two bits each, starting at the least significant bits.
The last group of four is zero-padded.
"""

import numpy as np

_GROUP_SIZE = 4
_GROUPS_PER_CHUNK = 1 << 16

# Lookup tables by control byte: each value's length, and which of the group's 16 bytes are stored.
_BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 4 * _GROUP_SIZE)


def n_control_bytes(n_values: int) -> int:
    return -(-n_values // _GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers and return the control and data streams."""
    controls, data = [], []
    for start in range(0, len(values), _GROUP_SIZE * _GROUPS_PER_CHUNK):
        chunk = values[start : start + _GROUP_SIZE * _GROUPS_PER_CHUNK]
        groups = np.pad(chunk.astype("<u4"), (0, -len(chunk) % _GROUP_SIZE)).reshape(
            -1, _GROUP_SIZE
        )
        codes = (
            (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
        )
        control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
        controls.append(control)
        data.append(groups.view(np.uint8).take(_stored_byte_indices(control)))
    return b"".join(controls), b"".join(data)


def decode(controls: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode the control and data streams. Raise ``ValueError`` if their sizes are inconsistent."""
    n_data_bytes = np.bincount(controls, minlength=256) @ _BYTE_LENGTHS.sum(axis=1)
    if len(controls) != n_control_bytes(n_values) or len(data) != n_data_bytes:
        raise ValueError(
            "The control bytes don't describe the data; it is cut off or damaged."
        )
    groups = np.zeros((len(controls), 4 * _GROUP_SIZE), np.uint8)
    offset = 0
    for start in range(0, len(controls), _GROUPS_PER_CHUNK):
        indices = _stored_byte_indices(controls[start : start + _GROUPS_PER_CHUNK])
        groups[start : start + _GROUPS_PER_CHUNK].put(
            indices, data[offset : offset + len(indices)]
        )
        offset += len(indices)
    return groups.view("<u4").ravel()[:n_values]


def _stored_byte_indices(controls: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(controls, axis=0))
