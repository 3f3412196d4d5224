"""Operations for preparing text and vectors as training data: tokens, filters, near copies, packing, search."""
