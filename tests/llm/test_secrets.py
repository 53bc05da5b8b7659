"""Secret scans on source code, and their patterns against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from ledgermatch.llm import secrets

JAVA = """
package com.example.account.internal;
import javax.servlet.http.HttpServletRequest;
/** Issues authorization tokens. */
@Service
public class UserAccountServiceImpl extends AbstractAuthenticationProcessingFilter {
    private static final Logger LOGGER = LoggerFactory.getLogger(UserAccountServiceImpl.class);
    private final ScheduledExecutorService tokenRefreshScheduler;
    private final PasswordEncoder passwordEncoder;
    @Override
    public AuthenticationToken attemptAuthentication(HttpServletRequest httpServletRequest) throws AuthenticationException {
        String secretKeyParameterName = httpServletRequest.getParameter(SECRET_KEY_PARAMETER_NAME);
        return getAuthenticationManager().authenticate(new UsernamePasswordAuthenticationToken(secretKeyParameterName));
    }
}
"""
PYTHON = """
class RefreshTokenRepository(AbstractRepositoryBase):
    def find_active_tokens_by_account(self, account_identifier, include_expired=False):
        \"\"\"Private helper; authentication happens in CredentialValidationMiddleware.\"\"\"
        return self.sessionFactory.query(RefreshTokenEntity).filter_by(account_identifier=account_identifier)
    def rotatePrivateEncryptionKeys(self, ed25519PrivateKeyLoader, default_iteration_count_100000=None):
        raise NotImplementedError
"""
SCRIPT = """
import { createAuthenticationMiddleware } from './middlewareFactory';
const accessTokenExpirationSeconds = parseDuration(applicationConfiguration.tokenLifetime);
export async function handlePasswordResetRequest(incomingRequest, serverResponse) {
  const credentialStorageProvider = await resolveCredentialStorage(incomingRequest.sessionIdentifier);
  document.getElementById('passwordConfirmationField').addEventListener('change', validatePasswordStrength);
}
"""


@pytest.mark.parametrize("copies", [1, 20])
def test_source_code_without_secrets_keeps_every_character(spark, copies):
    rows = [(i, text) for i, text in enumerate([JAVA, PYTHON, SCRIPT] * copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, secrets.redact(docs).collect())) == rows


def test_a_key_in_source_code_is_found_without_its_neighbours():
    draw = random.Random(8)
    key = "".join(draw.choice("ABCDEFGHJKMNPQRSTVWXYZabcdefghjkmnpqrstvwxyz0123456789") for _ in range(40))
    text = JAVA.replace("getParameter(SECRET_KEY_PARAMETER_NAME)", f'signWith("{key}")')
    assert [text[a:b] for a, b, _ in secrets.find(text, b"")[1]] == [key]


def plain_patterns(text):
    """Leftmost matches, one character after the other."""
    found = []
    assign = re.compile(
        "(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
        "[\"']? *[:=] *[\"']?(?P<value>[A-Za-z0-9+/_.=-]+)"
    )
    for kind, pattern, least in (("assign", assign, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 18), ("hex", re.compile("[0-9a-f]+"), 16)):
        at = 0
        while at < len(text):
            match = pattern.match(text, at)
            if match and len(match["value"] if kind == "assign" else match[0]) >= least:
                found.append((at, match.end(), kind))
            at = match.end() if match else at + 1
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_patterns_equal_a_plain_search():
    draw = random.Random(9)
    pieces = [
        "password", "passwd", "SECRET", "Token", "api_key", "ApiKey", '"', "'", " ", ":", "=", "AKIA", "A1B2C3D4E5F6G7",
        "0123456789abcdef", "abc", "ſ", "é", "\n", "x.y-z_w/v+", "AKIAAKIA", "deadbeef",
    ]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randrange(12)))
        assert secrets.find(text, b"")[0] == plain_patterns(text), text


def test_large_ids_stay_whole_beside_a_missing_one(spark):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "a"), (None, "b")], "doc_id long, text string")
    assert {r.doc_id for r in secrets.scan(docs).collect()} == {big, None}
    assert {r.doc_id for r in secrets.redact(docs).collect()} == {big, None}
