SELECT id, phone_masked, nickname, balance, status FROM app_users
WHERE contains(lower(phone_masked), 'ka') OR contains(lower(nickname), 'ka')
