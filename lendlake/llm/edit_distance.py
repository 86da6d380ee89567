"""Edit distance as a column expression, for use in join conditions.

Small, fixed thresholds use a banded bit-parallel algorithm (Hyyrö, 2003). All other thresholds use the
diagonal-transition algorithm (Ukkonen, 1985).
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BANDED_EDITS = 30
_BYTES_PER_CHAR = 4
_STRIDE = 16
_PADDING_CHAR = b"\xff" * _BYTES_PER_CHAR


def encode_code_points(text: Column | str) -> Column:
    """Encode text as fixed-width UTF-32 for constant-time character access."""
    return F.encode(text, "UTF-32")


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two ``encode_code_points`` values, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_BANDED_EDITS:
        raise ValueError(
            f"the band must fit in a long: max_edits must be from 0 to {MAX_BANDED_EDITS}"
        )
    distance = let(
        left,
        lambda left: let(
            right,
            lambda right: _distance_after_trimming_affixes(left, right, max_edits),
        ),
    )
    return F.when(
        F.abs(code_point_length(left) - code_point_length(right)) > max_edits,
        max_edits + 1,
    ).otherwise(distance)


def is_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two ``encode_code_points`` values are within ``max_edits`` edits, for a threshold of any size.

    Each iteration allows one more edit and records the furthest row reached on each diagonal of the distance matrix,
    so the cost is quadratic in the number of edits and nearly independent of text length. Rows, diagonals and edits
    are measured in bytes to save arithmetic in every cell. Rows can safely run past the end of a text because distances
    never decrease along a diagonal. Diagonals that cannot reach the final one with the remaining edits are pruned.
    """

    def search_diagonals(
        left: Column, right: Column, final_diagonal: Column, max_edit_bytes: Column
    ) -> Column:
        def extend_match(row: Column, diagonal: Column) -> Column:
            def matches_at(start: Column, num_bytes: Column | int) -> Column:
                return F.substring(left, start, num_bytes) == F.substring(
                    right, start + diagonal, num_bytes
                )

            remaining = F.shiftright(
                F.least(F.octet_length(left), F.octet_length(right) - diagonal)
                - row
                + 1,
                2,
            )
            match_length = let(
                F.greatest(remaining, F.lit(0)),
                lambda remaining: _common_affix_length(
                    remaining,
                    lambda offset, count: matches_at(
                        row + offset * _BYTES_PER_CHAR, count * _BYTES_PER_CHAR
                    ),
                ),
            )
            # Coincidental matches are short, so check for them directly to avoid the binary search.
            return (
                F.when(~matches_at(row, _BYTES_PER_CHAR), row)
                .when(~matches_at(row, 2 * _BYTES_PER_CHAR), row + _BYTES_PER_CHAR)
                .when(~matches_at(row, 3 * _BYTES_PER_CHAR), row + 2 * _BYTES_PER_CHAR)
                .otherwise(row + match_length * _BYTES_PER_CHAR)
            )

        def min_diagonal(edits: Column) -> Column:
            return F.greatest(-edits, final_diagonal - max_edit_bytes + edits)

        def advance_frontier(prev_rows: Column, edits: Column) -> Column:
            def get_start_row(index: Column) -> Column:
                advanced_row = (
                    F.greatest(F.get(prev_rows, index), F.get(prev_rows, index + 1))
                    + _BYTES_PER_CHAR
                )
                return F.greatest(F.get(prev_rows, index - 1), advanced_row)

            def null_if_finished(rows: Column) -> Column:
                is_finished = F.get(
                    rows, F.shiftright(final_diagonal - min_diagonal(edits), 2)
                ) > F.octet_length(left)
                return F.when(is_finished, None).otherwise(rows)

            bounds = min_diagonal(edits), F.least(
                edits, final_diagonal + max_edit_bytes - edits
            )
            indices = F.sequence(
                *(
                    F.shiftright(bound - min_diagonal(edits - _BYTES_PER_CHAR), 2)
                    for bound in bounds
                ),
                F.lit(1),
            )
            rows = F.zip_with(
                F.transform(indices, get_start_row),
                F.sequence(*bounds, F.lit(_BYTES_PER_CHAR)),
                extend_match,
            )
            return F.when(prev_rows.isNotNull(), let(rows, null_if_finished))

        frontier = F.aggregate(
            F.sequence(F.lit(0), max_edit_bytes, F.lit(_BYTES_PER_CHAR)),
            F.array(F.lit(1 - _BYTES_PER_CHAR)),
            advance_frontier,
        )
        return F.when(F.abs(final_diagonal) > max_edit_bytes, False).otherwise(
            frontier.isNull()
        )

    def check_distance(left: Column, right: Column) -> Column:
        final_diagonal = F.octet_length(right) - F.octet_length(left)
        return let(
            final_diagonal,
            lambda diagonal: let(
                max_edits * _BYTES_PER_CHAR,
                lambda max_edit_bytes: search_diagonals(
                    left, right, diagonal, max_edit_bytes
                ),
            ),
        )

    return let(left, lambda left: let(right, lambda right: check_distance(left, right)))


def _distance_after_trimming_affixes(
    left: Column, right: Column, max_edits: int
) -> Column:
    """Compute the banded distance after trimming the common prefix and suffix, which contribute no edits."""
    min_length = F.least(code_point_length(left), code_point_length(right))

    def prefix_matches(offset: Column, count: Column) -> Column:
        return slice_code_points(left, offset, count) == slice_code_points(
            right, offset, count
        )

    def suffix_matches(offset: Column, count: Column) -> Column:
        slices = (
            slice_code_points(text, code_point_length(text) - offset - count, count)
            for text in (left, right)
        )
        return next(slices) == next(slices)

    def compute_trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        row_text, column_text = (
            slice_code_points(
                text, prefix_len, code_point_length(text) - prefix_len - suffix_len
            )
            for text in (left, right)
        )
        padded_row_text = F.concat(F.lit(_PADDING_CHAR * max_edits), row_text)
        return let(
            padded_row_text,
            lambda row_text: let(
                column_text,
                lambda column_text: _compute_band_distance(
                    row_text, column_text, max_edits
                ),
            ),
        )

    return let(
        _common_affix_length(min_length, prefix_matches),
        lambda prefix_len: let(
            _common_affix_length(min_length - prefix_len, suffix_matches),
            lambda suffix_len: compute_trimmed_distance(prefix_len, suffix_len),
        ),
    )


def _compute_band_distance(
    padded_row_text: Column, column_text: Column, max_edits: int
) -> Column:
    """Slide a band of ``2 * max_edits + 1`` cells along the diagonal of the distance matrix, one column at a time.

    The band is stored as two bit vectors marking the cells with a vertical delta of +1 and -1 from the cell above. The
    distance is tracked on the diagonal that ends in the last cell. It never decreases, so the remaining strides are
    skipped once it exceeds ``max_edits``.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    final_diagonal = code_point_length(padded_row_text) - code_point_length(column_text)

    def build_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        return F.array(
            *(value.cast("long") for value in (vertical_pos, vertical_neg, distance))
        )

    def bitwise_or(*vectors: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), vectors)

    def process_column(state: Column, column: Column) -> Column:
        vertical_pos = state[0]
        vertical_neg = state[1]
        distance = state[2]

        def build_match_mask(character: Column) -> Column:
            cells = range(2 * max_edits + 1)
            matches = (
                slice_code_points(padded_row_text, column + cell, F.lit(1)) == character
                for cell in cells
            )
            return bitwise_or(
                *(
                    F.shiftleft(is_match.cast("long"), cell)
                    for cell, is_match in zip(cells, matches)
                )
            )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return bitwise_or(
                (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                    vertical_pos
                ),
                match_mask,
                vertical_neg,
            )

        def advance_band(diagonal_zero: Column) -> Column:
            horizontal_pos = bitwise_or(
                vertical_neg, F.bitwise_not(bitwise_or(diagonal_zero, vertical_pos))
            )
            shifted_zero = F.shiftright(diagonal_zero, 1)
            return build_state(
                bitwise_or(
                    diagonal_zero.bitwiseAND(vertical_pos),
                    F.bitwise_not(bitwise_or(shifted_zero, horizontal_pos)),
                ).bitwiseAND(band_mask),
                shifted_zero.bitwiseAND(horizontal_pos).bitwiseAND(band_mask),
                distance + 1 - F.getbit(diagonal_zero, final_diagonal),
            )

        next_state = let(
            let(
                let(slice_code_points(column_text, column, F.lit(1)), build_match_mask),
                compute_diagonal_zero,
            ),
            advance_band,
        )
        return F.when(
            (distance > max_edits) | (column >= code_point_length(column_text)), state
        ).otherwise(next_state)

    def process_stride(state: Column, first_column: Column) -> Column:
        columns = F.sequence(first_column, first_column + _STRIDE - 1)
        return F.when(state[2] > max_edits, state).otherwise(
            F.aggregate(columns, state, process_column)
        )

    initial_state = build_state(
        F.lit(band_mask - padding_mask),
        F.lit(padding_mask),
        F.abs(final_diagonal - max_edits),
    )
    return F.aggregate(
        F.sequence(F.lit(0), code_point_length(column_text), F.lit(_STRIDE)),
        initial_state,
        process_stride,
    )[2].cast("int")


def _common_affix_length(
    max_length: Column, matches_at: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix or suffix, up to ``max_length`` characters, by binary search."""

    def extend_match(length: Column, exponent: Column) -> Column:
        count = F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            (length + count <= max_length) & matches_at(length, count), length + count
        ).otherwise(length)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend_match,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def code_point_length(text: Column) -> Column:
    """Return the number of characters in an ``encode_code_points`` value."""
    return F.shiftright(F.octet_length(text), 2)


def slice_code_points(text: Column, offset: Column, count: Column) -> Column:
    """Return ``count`` characters of an ``encode_code_points`` value, starting at the zero-based ``offset``."""
    return F.substring(text, offset * _BYTES_PER_CHAR + 1, count * _BYTES_PER_CHAR)
