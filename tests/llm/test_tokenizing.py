import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forkline.llm.tokenizing import Encoder
from tests.llm.helpers import tokenizer

PARTS = st.sampled_from(
    [
        *"  \n\t\x1c\x85\xa0\u1680\u2003\u3000aSs'.,#|1é中\u0301",
        "'ll",
        "<|endoftext|>",
        " the",
    ]
)
TEXTS = st.lists(
    st.lists(PARTS | st.characters(codec="utf-8"), max_size=14).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def agrees(request):
    reference = tokenizer(request.param)
    encoder = Encoder(reference.to_str())

    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts]), end_id=7
        )
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    return assert_matches_reference


@settings(max_examples=1_000, deadline=None)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(agrees, texts):
    agrees(texts)


def test_low_code_points_inside_words_match_reference_tokenizer(agrees):
    agrees([f" a{chr(code_point)}{chr(code_point)}b" for code_point in range(0x900)])


@pytest.mark.parametrize("added", ["tokenish", "<a.b>", "two words"])
def test_added_tokens_are_not_split(added):
    reference = Tokenizer.from_str(tokenizer().to_str())
    text = f"so {added}, and un{added}ly."
    reference.add_tokens([added])
    ids, _ = Encoder(reference.to_str()).encode(pa.array([text.encode()]), end_id=7)
    assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 7]
