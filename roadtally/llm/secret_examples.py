"""Synthetic credentials and hard negatives for training the secret tagger. None of the credentials are real."""

import random
import string

_BASE62 = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key private_key client_secret auth_token "
    "credential db_password secret_key"
).split()
_NON_SECRET_NAMES = "name user host path mode title file_name encoding version class timeout label sort_key id".split()
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{}"',
    "{name}={}",
    "{name}: {}",
    '"{name}": "{}",',
    "{name} = '{}'",
    "{name} = {}",
)
_IDENTIFIER_PARTS = "get set user name buffer reader factory index item http request value list default handler".split()


def generate_credential(rng: random.Random) -> tuple[str, str, str]:
    """Generate a synthetic secret and its surrounding text as ``(prefix, secret, suffix)``."""

    def random_string(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
        )

    assignment = _generate_assignment_context(rng, _SECRET_NAMES)
    if rng.random() < 0.3:
        alphabet = rng.choice([_BASE62, string.ascii_lowercase + string.digits])
        password = random_string(alphabet, 7, 14) + random_string(string.digits, 1)
        prefix, suffix = rng.choice(
            [assignment] * 5
            + [(f"https://{rng.choice(_IDENTIFIER_PARTS)}:", "@example.com/")]
        )
        return prefix, password, suffix
    keys = (
        random_string(_HEX, 24, 64),
        random_string(_HEX, 24, 64).upper(),
        random_string(_BASE62, 20, 64),
        random_string(_BASE62, 4)
        + random_string(_BASE62 + "+/", 24, 56)
        + random_string(_BASE62, 4),
        "AKIA" + random_string(string.ascii_uppercase + "234567", 16),
        "AIza" + random_string(_BASE62 + "_-", 34) + random_string(_BASE62, 1),
        rng.choice(["ghp_", "sk_live_", "sk-", "glpat-"])
        + random_string(_BASE62, 20, 48),
        f"xoxb-{random_string(string.digits, 11, 13)}-{random_string(string.digits, 11, 13)}-{random_string(_BASE62, 24)}",
        f"eyJh{random_string(_BASE62, 16, 36)}.eyJ{random_string(_BASE62, 20, 60)}.{random_string(_BASE62, 43)}",
    )
    prefix, suffix = rng.choice(
        [assignment, assignment, ("", ""), ("", ""), ("Authorization: Bearer ", "")]
    )
    return prefix, rng.choice(keys), suffix


def generate_hard_negative(rng: random.Random) -> str:
    """Generate non-secret text that resembles a secret in context or format."""

    def random_int(max_digits: int) -> int:
        return rng.randrange(10 ** rng.randint(1, max_digits))

    parts = rng.choices(_IDENTIFIER_PARTS, k=rng.randint(2, 6))
    value = rng.choice(
        [
            parts[0] + "".join(parts[1:]).title(),
            "".join(map(str.title, parts)) + rng.choice(["", "2", "64"]),
            rng.choice([str.lower, str.upper])(
                rng.choice(["", "_", "-", "."]).join(parts)
            ),
            f"{parts[0]}{random_int(4)}",
            str(random_int(15)),
            f"{rng.choice(['', 'v'])}{'.'.join(str(random_int(3)) for _ in parts[:4])}",
            f"+{random_int(2)} ({random_int(3)}) {random_int(3)}-{random_int(4)}",
            f"20{random_int(2):02}-0{random_int(1)}-1{random_int(1)}T0{random_int(1)}:{random_int(2):02}:00Z",
            f"{parts[0]}.{random_int(2)}@{parts[1]}{random_int(1)}.example.com",
            f"https://example.com/{'/'.join(parts)}?page={random_int(3)}",
            "-".join("".join(rng.choices(_HEX, k=k)) for k in (8, 4, 4, 4, 12)),
        ]
    )
    placeholder = rng.choice(
        [
            "true",
            "false",
            "None",
            "null",
            "required",
            "${VALUE}",
            "os.environ",
            parts[0],
        ]
    )
    return rng.choice(
        [
            value,
            value,
            value.join(_generate_assignment_context(rng, _NON_SECRET_NAMES)),
            placeholder.join(_generate_assignment_context(rng, _SECRET_NAMES)),
            rng.choice(_SECRET_NAMES),
        ]
    )


def _generate_assignment_context(rng: random.Random, names: list[str]) -> list[str]:
    """Generate the prefix and suffix around the value in a config assignment."""
    name = rng.choice([str.lower, str.lower, str.upper])(rng.choice(names))
    return rng.choice(_ASSIGNMENT_TEMPLATES).replace("{name}", name).split("{}")
