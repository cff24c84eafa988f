-- The funnel in wide form: per raw country, a rate and a share column per signup method.
SELECT country,
       max(cvr) FILTER (event_type = 'SIGNUP_SCREEN_EMAIL_CLICK') AS email_cvr,
       coalesce(max(share) FILTER (event_type = 'SIGNUP_SCREEN_EMAIL_CLICK'), 0) AS email_share,
       max(cvr) FILTER (event_type = 'SIGNUP_SCREEN_GOOGLE_CLICK') AS google_cvr,
       coalesce(max(share) FILTER (event_type = 'SIGNUP_SCREEN_GOOGLE_CLICK'), 0) AS google_share,
       max(cvr) FILTER (event_type = 'SIGNUP_SCREEN_FACEBOOK_CLICK') AS facebook_cvr,
       coalesce(max(share) FILTER (event_type = 'SIGNUP_SCREEN_FACEBOOK_CLICK'), 0) AS facebook_share,
       max(cvr) FILTER (event_type = 'SIGNUP_SCREEN_KAKAO_CLICK') AS kakao_cvr,
       coalesce(max(share) FILTER (event_type = 'SIGNUP_SCREEN_KAKAO_CLICK'), 0) AS kakao_share
FROM (
${conversion_funnel}
)
GROUP BY country
